WITH orders AS (SELECT * FROM {{orders_table}}),
products AS (SELECT product_code FROM {{load_products}}),
stores AS (SELECT store_code FROM {{load_stores}}),
reloaded (table_name, n_rows, n_orphans) AS (
  SELECT 'dim_products', (SELECT count(*) FROM products),
         (SELECT count(product_code) FROM orders ANTI JOIN products USING (product_code))
  UNION ALL
  SELECT 'dim_store_details', (SELECT count(*) FROM stores),
         (SELECT count(store_code) FROM orders ANTI JOIN stores USING (store_code))
)
SELECT table_name, n_rows IS NOT NULL AS refreshed,
       rows_published AS rows_before, coalesce(n_rows, rows_published) AS rows_after,
       orphan_rows AS orphans_before, coalesce(n_orphans, orphan_rows) AS orphans_after
FROM {{load_star}} LEFT JOIN reloaded USING (table_name)
