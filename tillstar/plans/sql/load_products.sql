WITH raw_products AS (SELECT * EXCLUDE (file_id, row_label) FROM {{read_product_csv}})
SELECT * FROM {{dim_products}}
