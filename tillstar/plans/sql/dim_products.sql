SELECT * FROM (SELECT DISTINCT * EXCLUDE (fits) FROM {{typed_products}} WHERE fits)
WHERE product_code IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY product_code) = 1
