SELECT u.country_code AS user_country, s.country_code AS store_country,
       {{sales_channel store_type}} AS location, currency, count(*) AS n_orders,
       count(DISTINCT user_uuid) AS n_customers, {{money order_value}} AS revenue
FROM {{priced_orders}}
JOIN {{dim_users}} u USING (user_uuid)
JOIN {{dim_store_details}} s USING (store_code)
GROUP BY ALL
