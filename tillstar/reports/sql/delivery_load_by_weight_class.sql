SELECT year, {{sales_channel store_type}} AS location, weight_class, count(*) AS n_orders,
       sum(product_quantity)::BIGINT AS units,
       sum(coalesce(weight, 0) * product_quantity) AS total_kg,
       count(*) FILTER (weight IS NULL) AS unknown_weight_orders
FROM {{timed_sales}} JOIN {{dim_store_details}} USING (store_code)
WHERE product_quantity > 0
GROUP BY 1, 2, 3
