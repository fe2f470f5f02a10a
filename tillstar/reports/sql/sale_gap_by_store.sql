WITH sales AS (
  SELECT DISTINCT store_code, date_uuid, date_timestamp
  FROM {{orders_table}}
  JOIN {{dim_date_times}} USING (date_uuid)
  JOIN {{dim_store_details}} USING (store_code)
), gaps AS (
  SELECT store_code, date_diff('second', date_timestamp, lead(date_timestamp) OVER store) AS gap
  FROM sales
  WINDOW store AS (PARTITION BY store_code ORDER BY date_timestamp)
)
SELECT store_code, count(*) AS n_sales, avg(gap) AS mean_gap_seconds,
       median(gap) AS median_gap_seconds, max(gap) AS max_gap_seconds
FROM gaps
GROUP BY ALL
