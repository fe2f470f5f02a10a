SELECT currency, {{money order_value}} AS total_sales, month
FROM {{timed_sales}}
GROUP BY ALL
ORDER BY 2 DESC NULLS FIRST, month, currency
LIMIT 6
