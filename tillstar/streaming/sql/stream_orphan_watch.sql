SELECT table_name, key_value, count(*) AS orphan_rows, min(level_0) AS first_level_0,
       max(level_0) AS last_level_0
FROM {{order_keys}} ANTI JOIN {{published_keys}} USING (table_name, key_value)
WHERE fits
GROUP BY ALL
