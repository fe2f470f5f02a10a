WITH dim_users AS (SELECT * FROM {{clean_users}}),
dim_store_details AS (SELECT * FROM {{clean_stores}}),
dim_products AS (SELECT * FROM {{clean_products}}),
dim_date_times AS (SELECT * FROM {{clean_sale_times}}),
orders_table AS (SELECT * FROM {{clean_orders}}),
judged AS (
  SELECT table_name, column_name, raw_value AS bad_value, CASE
           WHEN column_name LIKE '%uuid' AND NOT {{is_uuid raw_value}} THEN 'uuid'
           WHEN column_name IN ('product_quantity', 'staff_numbers')
            AND TRY_CAST(raw_value AS BIGINT) NOT BETWEEN -32768 AND 32767 THEN 'smallint'
           WHEN column_name IN ('first_name', 'last_name', 'locality', 'continent')
            AND length(raw_value) > 255 THEN 'length' END AS broken_rule
  FROM (SELECT * FROM {{table_cells dim_users}}
        UNION ALL SELECT * FROM {{table_cells dim_store_details}}
        UNION ALL SELECT * FROM {{table_cells dim_products}}
        UNION ALL SELECT * FROM {{table_cells dim_date_times}}
        UNION ALL SELECT * FROM {{table_cells orders_table}})
)
SELECT *, count(*) AS n_rows FROM judged WHERE broken_rule IS NOT NULL GROUP BY ALL
