SELECT store_code, store_type,
       CASE WHEN NOT contains(staff_numbers, '.')
            THEN TRY_CAST({{plain_number staff_numbers}} AS INTEGER) END AS staff_numbers,
       {{mixed_date opening_date}} AS opening_date,
       address, locality,
       CASE continent WHEN 'eeEurope' THEN 'Europe' WHEN 'eeAmerica' THEN 'America'
            ELSE continent END AS continent,
       country_code,
       {{plain_number longitude}} AS longitude,
       {{plain_number latitude}} AS latitude
FROM (SELECT DISTINCT * EXCLUDE (lat) FROM {{without_null_words raw_stores}})
WHERE store_type IN ('Local', 'Mall Kiosk', 'Outlet', 'Super Store', 'Web Portal')
