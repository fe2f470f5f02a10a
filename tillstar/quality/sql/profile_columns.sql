WITH counts AS (
  SELECT table_name, column_name, data_type, raw_value, count(*) FILTER (is_cell) AS n_cells,
         count(raw_value) AS n
  FROM {{raw_cells}} GROUP BY 1, 2, 3, 4
)
SELECT table_name, column_name, data_type, sum(n_cells)::BIGINT AS n_rows,
       sum(n)::BIGINT AS non_null, count(raw_value) AS n_distinct,
       first(raw_value ORDER BY n DESC, raw_value) AS top_value, max(n) AS top_count
FROM counts
GROUP BY 1, 2, 3
