-- Every cell of a table as text, and one more row per column so that an empty table shows too.
SELECT '$value' AS table_name, column_name, raw_value, is_cell IS NOT NULL AS is_cell
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR), true AS is_cell FROM $value
      UNION ALL BY NAME SELECT NULL AS is_cell)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (is_cell))))
