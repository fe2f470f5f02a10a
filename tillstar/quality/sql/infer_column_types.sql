WITH kinds AS (
  SELECT table_name, column_name, CASE
           WHEN NOT is_cell THEN NULL
           WHEN coalesce(lower(raw_value), 'null') IN ('null', 'none', 'nan') THEN 'missing'
           WHEN {{is_integer raw_value}} THEN 'integer'
           WHEN regexp_full_match(raw_value, '[+-]?[0-9]+\.[0-9]+') THEN 'decimal'
           WHEN {{is_uuid raw_value}} THEN 'uuid'
           WHEN {{mixed_date raw_value}} IS NOT NULL THEN 'date'
           ELSE 'text' END AS kind
  FROM {{raw_cells}}
  WHERE data_type = 'string'
), counts AS (
  SELECT table_name, column_name,
         count(*) FILTER (kind = 'missing') AS n_missing,
         count(*) FILTER (kind = 'integer') AS n_integer,
         count(*) FILTER (kind = 'decimal') AS n_decimal,
         count(*) FILTER (kind = 'uuid') AS n_uuid,
         count(*) FILTER (kind = 'date') AS n_date,
         count(*) FILTER (kind = 'text') AS n_text
  FROM kinds GROUP BY 1, 2
)
SELECT *, CASE greatest(n_integer, n_decimal, n_uuid, n_date, n_text)
            WHEN 0 THEN 'empty' WHEN n_integer THEN 'integer' WHEN n_decimal THEN 'decimal'
            WHEN n_uuid THEN 'uuid' WHEN n_date THEN 'date' ELSE 'text' END AS suggested_type
FROM counts
