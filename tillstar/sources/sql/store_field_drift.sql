WITH records AS (SELECT * FROM {{first_store_answers}}),
fields AS (
  SELECT field.key AS field_name,
         CASE WHEN field.type = 'VARCHAR' THEN 'string'
              WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
              ELSE lower(field.type) END AS json_type
  FROM records, json_each(record) field
  QUALIFY row_number() OVER (PARTITION BY store_number, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name, json_type, count(*) AS n_records FROM fields GROUP BY ALL
UNION ALL
SELECT field_name, 'missing', (SELECT count(*) FROM records) - count(*) AS n_missing
FROM fields GROUP BY field_name HAVING n_missing > 0
