-- The orders of known products, with the product's columns and the exact order value.
SELECT *, TRY_CAST(product_price::VARCHAR AS DECIMAL(28, 4)) * product_quantity AS order_value
FROM {{orders_table}} JOIN {{dim_products}} USING (product_code)
