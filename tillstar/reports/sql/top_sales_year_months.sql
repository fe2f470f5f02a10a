SELECT currency, {{money order_value}} AS total_sales, year, month
FROM {{timed_sales}}
GROUP BY ALL
ORDER BY 2 DESC NULLS FIRST, year, month, currency
LIMIT 10
