SELECT sum(staff_numbers)::BIGINT AS total_staff_numbers, country_code
FROM {{dim_store_details}}
GROUP BY ALL
ORDER BY 1 DESC NULLS FIRST, 2 NULLS LAST
