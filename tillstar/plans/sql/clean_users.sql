WITH parsed AS (
  SELECT DISTINCT * REPLACE ({{mixed_date date_of_birth}} AS date_of_birth,
                             {{mixed_date join_date}} AS join_date)
  FROM {{without_null_words raw_users}}
)
SELECT user_uuid, first_name, last_name, date_of_birth, email_address, address, country,
       CASE WHEN country = 'United Kingdom' THEN 'GB' ELSE country_code END AS country_code,
       CASE WHEN {{is_uk_phone phone_number}}
            THEN regexp_replace(replace(replace(phone_number, '+440', '0'), '+44', '0'),
                                '[() -]', '', 'g') END AS phone_number,
       join_date
FROM parsed
WHERE contains(email_address, '@')
