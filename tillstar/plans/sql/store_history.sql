WITH earlier AS (
  SELECT store_code, store_type, staff_numbers, locality, country_code FROM {{dim_store_details}}
), later AS (
  SELECT store_code, store_type, staff_numbers, locality, country_code FROM {{load_stores}}
), versions AS (
  SELECT *, 1 AS store_version, NULL::TIMESTAMP AS valid_from, NULL::TIMESTAMP AS valid_to
  FROM (SELECT * FROM earlier INTERSECT SELECT * FROM later)
  UNION ALL
  SELECT *, 1, NULL, (SELECT max(received_at) FROM store_responses)
  FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
  UNION ALL
  SELECT *, CASE WHEN store_code IN (SELECT store_code FROM earlier) THEN 2 ELSE 1 END,
         (SELECT max(received_at) FROM store_responses), NULL
  FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
)
SELECT store_code, store_version, store_type, staff_numbers, locality, country_code,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
