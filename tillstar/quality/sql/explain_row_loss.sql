WITH unrepeated (table_name, n_distinct) AS (
  SELECT 'dim_users', count(*)
  FROM (SELECT DISTINCT * REPLACE ({{mixed_date date_of_birth}} AS date_of_birth,
                                   {{mixed_date join_date}} AS join_date)
        FROM {{without_null_words raw_users}})
  UNION ALL SELECT 'dim_card_details', count(*)
  FROM (SELECT DISTINCT * FROM {{without_null_words raw_cards}})
  UNION ALL SELECT 'dim_store_details', count(*)
  FROM (SELECT DISTINCT * EXCLUDE (lat) FROM {{without_null_words raw_stores}})
  UNION ALL SELECT 'dim_products', count(*)
  FROM (SELECT DISTINCT * FROM {{without_null_words raw_products}})
  UNION ALL SELECT 'dim_date_times', count(*) FROM raw_sale_times
  UNION ALL SELECT 'orders_table', count(*) FROM {{clean_orders}}
), per_key AS (
  SELECT table_name, key_value, count(*) AS cleaned, count(*) FILTER (fits) AS fitting,
         count(DISTINCT content) FILTER (fits) AS merged
  FROM {{typed_rows}} GROUP BY 1, 2
  UNION ALL SELECT table_name, NULL, 0, 0, 0 FROM unrepeated
)
SELECT table_name, rows_in, rows_in - n_distinct AS repeated_rows,
       (n_distinct - sum(cleaned))::BIGINT AS filtered_rows,
       sum(cleaned - fitting)::BIGINT AS misfit_rows,
       sum(fitting - merged)::BIGINT AS merged_rows,
       sum(if(key_value IS NULL, merged, 0))::BIGINT AS null_key_rows,
       sum(if(key_value IS NOT NULL AND merged > 1, merged, 0))::BIGINT AS shared_key_rows,
       count(key_value) FILTER (merged = 1) AS rows_published
FROM {{extract_sizes}} JOIN unrepeated USING (table_name) JOIN per_key USING (table_name)
GROUP BY table_name, rows_in, n_distinct
