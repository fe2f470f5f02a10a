WITH files AS (
  SELECT 'card_pdf_files' AS table_name, * FROM card_pdf_files
  UNION ALL SELECT 'product_csv_files', * REPLACE (encode(file_body) AS file_body)
  FROM product_csv_files
  UNION ALL SELECT 'sale_time_files', * REPLACE (encode(file_body) AS file_body)
  FROM sale_time_files
), counts AS (
  SELECT table_name, file_id, count(*) AS n
  FROM (SELECT 'card_pdf_files' AS table_name, file_id FROM {{read_card_pdfs}}
        UNION ALL SELECT 'product_csv_files', file_id FROM {{read_product_csv}}
        UNION ALL SELECT 'sale_time_files', file_id FROM {{read_sale_time_json}})
  GROUP BY ALL
)
SELECT table_name, file_id, file_name, octet_length(file_body) AS n_bytes,
       coalesce(n, 0) AS n_records,
       CASE WHEN file_body IS NOT NULL THEN nullif(first(file_id) OVER same, file_id) END AS copy_of
FROM files LEFT JOIN counts USING (table_name, file_id)
WINDOW same AS (PARTITION BY table_name, file_body ORDER BY received_at, file_id)
