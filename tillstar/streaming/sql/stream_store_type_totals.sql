SELECT country_code, store_type, {{sales_channel store_type}} AS location, count(*) AS n_orders,
       coalesce(sum(product_quantity), 0)::BIGINT AS units,
       count(*) / sum(count(*)) OVER () AS order_share
FROM {{orders_table}} JOIN {{dim_store_details}} USING (store_code)
GROUP BY country_code, store_type
