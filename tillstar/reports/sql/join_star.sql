SELECT level_0, date_timestamp, store_code, store_type, s.country_code AS store_country,
       product_code, category, currency, product_quantity, order_value::DOUBLE AS order_value,
       user_uuid, u.country_code AS user_country, card_provider
FROM {{timed_sales}}
JOIN {{dim_store_details}} s USING (store_code)
LEFT JOIN {{dim_users}} u USING (user_uuid)
LEFT JOIN {{dim_card_details}} USING (card_number)
