SELECT country_code AS country, count(*) AS total_number_of_stores
FROM {{dim_store_details}}
WHERE store_type <> 'Web Portal'
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
