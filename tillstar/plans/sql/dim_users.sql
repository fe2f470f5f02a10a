SELECT * FROM (SELECT DISTINCT * EXCLUDE (fits) FROM {{typed_users}} WHERE fits)
WHERE user_uuid IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY user_uuid) = 1
