-- The cleaned users, each marked by whether it fits the declared types.
SELECT * REPLACE (lower(user_uuid) AS user_uuid),
       ({{is_uuid user_uuid}} AND length(first_name) <= 255 AND length(last_name) <= 255)
         IS NOT FALSE AS fits
FROM {{clean_users}}
