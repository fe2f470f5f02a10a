SELECT user_uuid, count(DISTINCT date_uuid) AS n_sales,
       coalesce(sum(product_quantity), 0)::BIGINT AS units,
       min(date_timestamp) AS first_sale, max(date_timestamp) AS last_sale,
       ((max(max(date_timestamp)) OVER ())::DATE - max(date_timestamp)::DATE)::INTEGER
         AS recency_days,
       coalesce({{money CASE WHEN currency = '£' THEN order_value END}}, 0) AS spend_gbp,
       coalesce({{money CASE WHEN currency = '€' THEN order_value END}}, 0) AS spend_eur,
       coalesce({{money CASE WHEN currency = '$' THEN order_value END}}, 0) AS spend_usd
FROM {{dim_users}} LEFT JOIN {{timed_sales}} USING (user_uuid)
GROUP BY user_uuid
