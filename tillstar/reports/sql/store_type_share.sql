WITH counts AS (
  SELECT store_type, count(*) AS n, sum(count(*)) OVER () AS total
  FROM {{orders_table}} JOIN {{dim_store_details}} USING (store_code)
  GROUP BY store_type
)
SELECT store_type, n AS total_sales, ((20000 * n + total) // (2 * total)) / 100 AS percentage_total
FROM counts
ORDER BY n DESC, store_type
