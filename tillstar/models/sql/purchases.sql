-- Who bought what, before the held-out year and from then on.
SELECT DISTINCT user_uuid, product_code, still_available, year(date_timestamp) < 2024 AS is_history
FROM {{priced_orders}}
JOIN {{dim_date_times}} USING (date_uuid)
JOIN {{dim_users}} USING (user_uuid)
WHERE product_quantity > 0
