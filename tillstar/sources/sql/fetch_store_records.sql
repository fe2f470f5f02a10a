SELECT store_number, attempts, record ->> 'address' AS address,
       record ->> 'longitude' AS longitude, record ->> 'lat' AS lat,
       record ->> 'locality' AS locality, record ->> 'store_code' AS store_code,
       record ->> 'staff_numbers' AS staff_numbers, record ->> 'opening_date' AS opening_date,
       record ->> 'store_type' AS store_type, record ->> 'latitude' AS latitude,
       record ->> 'country_code' AS country_code, record ->> 'continent' AS continent
FROM {{first_store_answers}}
