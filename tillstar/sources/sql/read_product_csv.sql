WITH lines AS (
  SELECT file_id, unnest(regexp_extract_all(file_body, '("[^"]*"|[^"\n])+')[2:]) AS line
  FROM product_csv_files
  WHERE rtrim(split_part(file_body, chr(10), 1), chr(13))
        = ',product_name,product_price,weight,category,EAN,date_added,uuid,removed,product_code'
), records AS (
  SELECT file_id, list_transform(
           regexp_extract_all(rtrim(line, chr(13)) || ',', '((?:"[^"]*")+|[^,]*),', 1),
           lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         ) AS texts
  FROM lines
  WHERE line <> chr(13)
), nulled AS (
  SELECT file_id, list_transform(texts, lambda cell: CASE WHEN cell NOT IN (
           '', 'N/A', 'n/a', 'NA', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN cell END) AS v
  FROM records
  WHERE len(texts) <= 10
)
SELECT file_id, v[1] AS row_label, v[2] AS product_name, v[3] AS product_price, v[4] AS weight,
       v[5] AS category, v[6] AS ean, v[7] AS date_added, v[8] AS product_uuid, v[9] AS removed,
       v[10] AS product_code
FROM nulled
