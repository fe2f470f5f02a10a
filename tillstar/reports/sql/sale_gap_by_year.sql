SELECT year(date_timestamp)::INTEGER AS year, avg(gap_seconds) AS actual_time_taken
FROM {{gap_to_next_sale}}
GROUP BY ALL
ORDER BY 2 DESC NULLS FIRST, 1
LIMIT 5
