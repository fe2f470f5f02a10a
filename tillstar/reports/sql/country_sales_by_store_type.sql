SELECT currency, {{money order_value}} AS total_sales, store_type, country_code
FROM {{timed_sales}} JOIN {{dim_store_details}} USING (store_code)
WHERE country_code = 'DE'
GROUP BY ALL
ORDER BY 2 NULLS LAST, store_type, currency
