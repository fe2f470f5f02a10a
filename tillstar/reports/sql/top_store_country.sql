SELECT country AS country_code, total_number_of_stores AS count
FROM {{stores_by_country}}
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 1
