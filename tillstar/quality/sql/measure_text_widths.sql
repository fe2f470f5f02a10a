WITH dim_users AS (SELECT country_code FROM {{clean_users}}),
dim_card_details AS (SELECT card_number, expiry_date FROM {{clean_cards}}),
dim_store_details AS (SELECT store_code, country_code FROM {{clean_stores}}),
dim_products AS (SELECT ean, product_code, weight_class FROM {{clean_products}}),
orders_table AS (SELECT store_code, card_number, product_code FROM {{clean_orders}})
SELECT table_name, column_name, greatest(max(length(raw_value)), 1)::INTEGER AS max_width
FROM (SELECT * FROM {{table_cells dim_users}}
      UNION ALL SELECT * FROM {{table_cells dim_card_details}}
      UNION ALL SELECT * FROM {{table_cells dim_store_details}}
      UNION ALL SELECT * FROM {{table_cells dim_products}}
      UNION ALL SELECT * FROM {{table_cells orders_table}})
GROUP BY ALL
