SELECT table_name, key_value, count(*) AS orphan_rows
FROM {{order_keys}} ANTI JOIN {{typed_rows}} USING (table_name, key_value)
GROUP BY ALL
