WITH arrivals AS (
  SELECT date_timestamp,
         date_diff('second', date_timestamp, max(date_timestamp) OVER (ORDER BY row_index))
           AS lateness
  FROM {{arrived_sale_times}}
)
SELECT year(date_timestamp)::INTEGER AS year, month(date_timestamp)::INTEGER AS month,
       count(*) AS n_rows, count(*) FILTER (lateness > 0) AS late_rows,
       count(*) FILTER (lateness > 86400) AS over_day_rows,
       count(*) FILTER (lateness > 30 * 86400) AS over_month_rows,
       max(lateness) AS max_lateness_seconds
FROM arrivals
GROUP BY 1, 2
