SELECT CASE table_name WHEN 'raw_users' THEN 'dim_users' WHEN 'raw_cards' THEN 'dim_card_details'
            WHEN 'raw_stores' THEN 'dim_store_details' WHEN 'raw_products' THEN 'dim_products'
            WHEN 'raw_sale_times' THEN 'dim_date_times' ELSE 'orders_table' END || '_raw'
         AS snapshot_name,
       column_name, count(*) FILTER (is_cell) AS n_rows,
       count(*) FILTER (is_cell AND raw_value IS NULL) AS n_null,
       count(*) FILTER (raw_value = '') AS n_empty,
       coalesce(sum(length(raw_value)), 0)::BIGINT AS total_chars
FROM {{raw_cells}}
GROUP BY table_name, column_name
