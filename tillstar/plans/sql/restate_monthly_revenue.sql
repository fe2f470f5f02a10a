WITH entries AS (
  SELECT false AS is_after, date_timestamp, currency, order_value
  FROM {{priced_orders}} JOIN {{dim_date_times}} USING (date_uuid)
  UNION ALL
  SELECT true, date_timestamp, currency,
         TRY_CAST(product_price::VARCHAR AS DECIMAL(28, 4)) * product_quantity
  FROM {{orders_table}}
  JOIN {{upsert_products}} USING (product_code)
  JOIN {{backfill_sale_times}} USING (date_uuid)
)
SELECT year(date_timestamp)::INTEGER AS year, month(date_timestamp)::INTEGER AS month, currency,
       count(*) FILTER (NOT is_after) AS orders_before, count(*) FILTER (is_after) AS orders_after,
       coalesce({{money CASE WHEN NOT is_after THEN order_value END}}, 0) AS revenue_before,
       coalesce({{money CASE WHEN is_after THEN order_value END}}, 0) AS revenue_after
FROM entries
GROUP BY 1, 2, 3
