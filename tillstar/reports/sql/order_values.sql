-- The values whose quantiles approx_order_value_quantiles estimates.
SELECT store_type, currency, product_price * product_quantity AS value
FROM {{priced_orders}} JOIN {{dim_store_details}} USING (store_code)
WHERE value IS NOT NULL
