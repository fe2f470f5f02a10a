SELECT count(*) AS number_of_sales, sum(product_quantity)::BIGINT AS product_quantity_count,
       {{sales_channel store_type}} AS location
FROM {{orders_table}} JOIN {{dim_store_details}} USING (store_code)
GROUP BY ALL
