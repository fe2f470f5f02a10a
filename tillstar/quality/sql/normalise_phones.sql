WITH phones AS (
  SELECT row_index, phone_number AS raw_phone,
         CASE WHEN {{is_uk_phone phone_number}} THEN phone_number END AS valid_phone
  FROM raw_users
)
SELECT row_index, raw_phone, valid_phone IS NOT NULL AS is_valid,
       regexp_replace(replace(replace(valid_phone, '+440', '0'), '+44', '0'), '[() -]', '', 'g')
         AS phone_number,
       replace(replace(regexp_replace(valid_phone, '[() -]', '', 'g'), '+440', '0'), '+44', '0')
         AS corrected_phone
FROM phones
