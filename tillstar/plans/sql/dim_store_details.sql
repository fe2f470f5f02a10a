SELECT * REPLACE (TRY_CAST(staff_numbers AS SMALLINT) AS staff_numbers)
FROM (SELECT DISTINCT * EXCLUDE (fits) FROM {{typed_stores}} WHERE fits)
WHERE store_code IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY store_code) = 1
