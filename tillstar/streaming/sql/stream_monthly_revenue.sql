WITH times AS (
  SELECT lower(date_uuid) AS date_uuid, arg_min(date_timestamp, row_index) AS date_timestamp
  FROM {{arrived_sale_times}} GROUP BY 1
)
SELECT year(date_timestamp)::INTEGER AS year, month(date_timestamp)::INTEGER AS month, currency,
       count(*) AS n_orders, {{money order_value}} AS revenue
FROM {{priced_orders}} JOIN times USING (date_uuid)
GROUP BY ALL
