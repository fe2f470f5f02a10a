SELECT table_name, key_value
FROM {{typed_rows}}
WHERE fits AND key_value IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT content) = 1
