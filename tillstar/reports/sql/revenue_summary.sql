SELECT currency, grouping(year, month, country_code, store_type)::INTEGER AS total_level,
       year, month, country_code, store_type, count(*) AS n_orders,
       coalesce(sum(product_quantity), 0)::BIGINT AS units, {{money order_value}} AS revenue
FROM {{timed_sales}} JOIN {{dim_store_details}} USING (store_code)
GROUP BY currency, CUBE (year, month, country_code, store_type)
