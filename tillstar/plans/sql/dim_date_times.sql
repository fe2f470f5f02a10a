SELECT * FROM (SELECT DISTINCT * EXCLUDE (fits) FROM {{typed_sale_times}} WHERE fits)
QUALIFY count(*) OVER (PARTITION BY date_uuid) = 1
