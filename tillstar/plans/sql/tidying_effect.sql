-- What tidying does to each column of one table.
WITH tidied AS (
  SELECT DISTINCT * FROM {{without_null_words $value}}
), filled AS (
  SELECT * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM tidied)
  WHERE list_count(list_value(*COLUMNS(*))) > 0
), earlier AS (
  SELECT column_name, count(*) FILTER (is_cell) AS rows_in,
         count(*) FILTER (lower(raw_value) IN ('null', 'none', 'nan')) AS nulled_values
  FROM {{table_cells $value}} GROUP BY column_name
), later AS (
  SELECT column_name, count(*) FILTER (is_cell) AS rows_out, count(raw_value) AS non_null
  FROM {{table_cells filled}} GROUP BY column_name
)
SELECT '$value' AS table_name, column_name, rows_in, rows_out, nulled_values, non_null,
       non_null = 0 AS dropped
FROM earlier JOIN later USING (column_name)
