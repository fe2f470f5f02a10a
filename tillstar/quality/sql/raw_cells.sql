SELECT *, if(column_name IN ('row_index', 'level_0', 'product_quantity'), 'bigint', 'string')
            AS data_type
FROM (SELECT * FROM {{table_cells raw_users}}
      UNION ALL SELECT * FROM {{table_cells raw_cards}}
      UNION ALL SELECT * FROM {{table_cells raw_stores}}
      UNION ALL SELECT * FROM {{table_cells raw_products}}
      UNION ALL SELECT * FROM {{table_cells raw_sale_times}}
      UNION ALL SELECT * FROM {{table_cells raw_orders}})
