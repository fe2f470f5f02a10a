SELECT * REPLACE (lower(date_uuid) AS date_uuid, lower(user_uuid) AS user_uuid),
       ({{is_uuid date_uuid}} AND {{is_uuid user_uuid}}
        AND product_quantity BETWEEN -32768 AND 32767) IS NOT FALSE AS fits
FROM {{clean_orders}}
