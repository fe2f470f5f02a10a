-- Putting the file in front of each code lets the rules of a load see every file on its own.
WITH stored AS (SELECT * FROM {{dim_products}}),
prepared AS (
  WITH raw_products AS (
    SELECT * EXCLUDE (file_id, row_label) REPLACE (file_id || ':' || product_code AS product_code)
    FROM {{read_product_csv}}
    WHERE lower(product_code) NOT IN ('null', 'none', 'nan')
  )
  SELECT * REPLACE (substr(product_code, instr(product_code, ':') + 1) AS product_code),
         split_part(product_code, ':', 1)::BIGINT AS source_file_id
  FROM {{dim_products}}
)
SELECT merged.*
FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM prepared) merged
LEFT JOIN product_csv_files ON file_id = source_file_id
QUALIFY row_number() OVER (PARTITION BY product_code
                           ORDER BY received_at DESC NULLS LAST, file_id DESC) = 1
