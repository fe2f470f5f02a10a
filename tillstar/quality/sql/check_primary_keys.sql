SELECT table_name, key_value, count(*) AS n_rows
FROM {{typed_rows}}
WHERE table_name <> 'orders_table'
GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1
