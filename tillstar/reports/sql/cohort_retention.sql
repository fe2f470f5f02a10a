WITH members AS (
  SELECT user_uuid, date_trunc('month', join_date)::DATE AS cohort_month,
         count(*) OVER (PARTITION BY date_trunc('month', join_date)) AS cohort_size
  FROM {{dim_users}}
)
SELECT cohort_month, date_diff('month', cohort_month, date_timestamp)::INTEGER AS months_since,
       cohort_size, count(DISTINCT user_uuid) AS active_customers,
       count(DISTINCT user_uuid) / cohort_size AS retention
FROM {{orders_table}} JOIN members USING (user_uuid) JOIN {{dim_date_times}} USING (date_uuid)
GROUP BY 1, 2, 3
HAVING min(date_timestamp) >= cohort_month
