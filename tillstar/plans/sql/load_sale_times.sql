WITH raw_sale_times AS (SELECT *, 0 AS row_index FROM {{read_sale_time_json}})
SELECT * FROM {{dim_date_times}}
