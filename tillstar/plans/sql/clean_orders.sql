SELECT DISTINCT level_0, date_uuid, user_uuid, card_number, store_code, product_code,
       product_quantity
FROM {{without_null_words raw_orders}}
