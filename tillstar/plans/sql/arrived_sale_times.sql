-- The cleaned sale times with their order of arrival.
SELECT * FROM (
  SELECT row_index, date_uuid, time_period,
         try_strptime(sale_year || '-' || sale_month || '-' || sale_day || ' ' || time_of_day,
                      '%Y-%m-%d %H:%M:%S') AS date_timestamp
  FROM raw_sale_times
  WHERE regexp_full_match(sale_year, '\d{4}') AND regexp_full_match(sale_month, '\d\d?')
    AND regexp_full_match(sale_day, '\d\d?')
    AND regexp_full_match(time_of_day, '([01]?\d|2[0-3])(:[0-5]?\d){2}')
)
WHERE year(date_timestamp) BETWEEN 1678 AND 2261
  AND date_uuid IS NOT NULL AND time_period IS NOT NULL
