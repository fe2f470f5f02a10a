WITH RECURSIVE users AS (SELECT * FROM {{dim_users}}),
holdings AS (
  SELECT user_uuid, 'email' AS kind, lower(trim(email_address, ' ')) AS token FROM users
  UNION
  SELECT user_uuid, 'card', card_number
  FROM {{orders_table}} JOIN users USING (user_uuid) JOIN {{dim_card_details}} USING (card_number)
), links AS (
  SELECT DISTINCT a.user_uuid, b.user_uuid AS other
  FROM holdings a JOIN holdings b USING (kind, token)
), reached (user_uuid, origin) AS (
  SELECT user_uuid, user_uuid FROM users
  UNION
  SELECT other, origin FROM reached JOIN links USING (user_uuid) WHERE origin < other
)
SELECT user_uuid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_uuid
