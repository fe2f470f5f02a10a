SELECT * REPLACE (lower(product_uuid) AS product_uuid),
       {{is_uuid product_uuid}} IS NOT FALSE AS fits
FROM {{clean_products}}
