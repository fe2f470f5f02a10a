-- The true frequency of every key value, from which approx_hot_keys picks the greatest.
WITH facts AS {{orders_table}}
SELECT name AS column_name, value AS key_value, count(*) AS n_rows,
       (SELECT count(*) FROM facts) AS total_rows
FROM (UNPIVOT facts ON date_uuid, user_uuid, card_number, store_code, product_code)
GROUP BY name, value
