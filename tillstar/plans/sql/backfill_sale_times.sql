SELECT date_uuid, coalesce(b.date_timestamp, a.date_timestamp) AS date_timestamp,
       coalesce(b.time_period, a.time_period) AS time_period,
       CASE WHEN a.date_timestamp IS NULL THEN 'inserted'
            WHEN a.date_timestamp <> b.date_timestamp OR a.time_period <> b.time_period
            THEN 'updated' ELSE 'kept' END AS merge_action,
       a.date_timestamp AS previous_timestamp, coalesce(n, 0) AS n_orders
FROM {{dim_date_times}} a
FULL JOIN {{load_sale_times}} b USING (date_uuid)
LEFT JOIN (SELECT date_uuid, count(*) AS n FROM {{orders_table}} GROUP BY ALL) USING (date_uuid)
