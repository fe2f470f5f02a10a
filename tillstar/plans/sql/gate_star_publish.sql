WITH faults AS (
  SELECT table_name, count(fits) AS rows_cleaned, count(*) FILTER (NOT fits) AS misfit_rows,
         coalesce(sum(n_rows), 0)::BIGINT AS bad_key_rows,
         coalesce(sum(orphan_rows), 0)::BIGINT AS orphan_rows
  FROM (SELECT * FROM {{extract_sizes}}
        UNION ALL BY NAME SELECT * FROM {{typed_rows}}
        UNION ALL BY NAME SELECT * FROM {{check_primary_keys}}
        UNION ALL BY NAME SELECT * FROM {{check_foreign_keys}})
  GROUP BY table_name
)
SELECT *, bool_and(passed) OVER () AS published
FROM (SELECT *, misfit_rows + bad_key_rows + orphan_rows = 0 AS passed FROM faults)
