WITH sizes AS (
  SELECT *, rows_in - repeated_rows - filtered_rows AS rows_cleaned,
         repeated_rows + filtered_rows AS lost
  FROM {{explain_row_loss}}
), orphans AS (
  SELECT table_name, sum(orphan_rows) AS n FROM {{stream_orphan_watch}} GROUP BY ALL
)
SELECT table_name, rows_in, rows_cleaned, rows_published,
       ((2000 * lost + rows_in) // nullif(2 * rows_in, 0)) / 10 AS loss_pct,
       CASE WHEN lost * 10 > rows_in THEN 'warning' WHEN lost > 0 THEN 'info' ELSE 'none' END
         AS loss_level,
       CASE WHEN table_name <> 'orders_table' THEN coalesce(n, 0)::BIGINT END AS orphan_rows
FROM sizes LEFT JOIN orphans USING (table_name)
