WITH totals AS (
  SELECT store_code, currency, country_code, store_type, staff_numbers,
         round(sum(order_value), 2) AS amount
  FROM {{priced_orders}} JOIN {{dim_store_details}} USING (store_code)
  GROUP BY ALL
)
SELECT * EXCLUDE (amount), amount::DOUBLE AS revenue,
       amount::DOUBLE / nullif(staff_numbers, 0) AS revenue_per_staff,
       amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY country_code, currency), 0)::DOUBLE
         AS country_share
FROM totals
