-- The true figures that approx_active_customers estimates.
SELECT store_type, period, count(*) AS n_orders, count(DISTINCT user_uuid) AS n_customers
FROM {{orders_table}}
JOIN {{dim_date_times}} USING (date_uuid)
JOIN {{dim_store_details}} USING (store_code),
unnest([strftime(date_timestamp, '%Y-%m'), strftime(date_timestamp, '%Y'), 'all']) AS p(period)
WHERE user_uuid IS NOT NULL
GROUP BY ALL
