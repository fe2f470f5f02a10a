WITH columns AS (
  SELECT table_name, unnest(names) AS column_name
  FROM (VALUES
    ('dim_users', ['first_name', 'last_name', 'date_of_birth', 'email_address', 'address',
                   'country', 'country_code', 'phone_number', 'join_date']),
    ('dim_card_details', ['expiry_date', 'card_provider', 'date_payment_confirmed']),
    ('dim_store_details', ['store_type', 'staff_numbers', 'opening_date', 'address', 'locality',
                           'continent', 'country_code', 'longitude', 'latitude']),
    ('dim_products', ['product_name', 'product_price', 'currency', 'weight', 'weight_class',
                      'category', 'ean', 'date_added', 'product_uuid', 'still_available']),
    ('dim_date_times', ['date_timestamp', 'time_period'])) AS listed(table_name, names)
), disputes AS (
  SELECT *, count(*) OVER (PARTITION BY table_name, key_value) = 1 AS is_sole,
         count(DISTINCT key_value) OVER (PARTITION BY table_name) AS shared
  FROM (SELECT table_name, key_value, column_name
        FROM {{typed_rows}} JOIN columns USING (table_name)
        WHERE fits AND key_value IS NOT NULL
        GROUP BY ALL
        HAVING count(DISTINCT json_extract(content, column_name)::VARCHAR) > 1)
)
SELECT table_name, column_name,
       coalesce(max(max(shared)) OVER (PARTITION BY table_name), 0) AS shared_keys,
       count(key_value) AS disputed_keys, count(*) FILTER (is_sole) AS sole_cause_keys
FROM columns LEFT JOIN disputes USING (table_name, column_name)
GROUP BY table_name, column_name
