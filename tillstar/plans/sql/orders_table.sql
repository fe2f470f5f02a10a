SELECT * EXCLUDE (fits) REPLACE (TRY_CAST(product_quantity AS SMALLINT) AS product_quantity)
FROM {{typed_orders}}
WHERE fits
