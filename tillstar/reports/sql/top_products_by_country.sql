WITH totals AS (
  SELECT country_code, currency, product_code, sum(product_quantity)::BIGINT AS units,
         {{money order_value}} AS revenue
  FROM {{priced_orders}} JOIN {{dim_store_details}} USING (store_code)
  GROUP BY ALL
)
SELECT country_code, currency,
       row_number() OVER (PARTITION BY country_code, currency
                          ORDER BY revenue DESC, product_code)::INTEGER AS sales_rank,
       product_code, units, revenue
FROM totals
WHERE revenue IS NOT NULL
QUALIFY sales_rank <= 10
