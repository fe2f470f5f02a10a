-- The first usable answer for each store number.
SELECT * FROM (
  SELECT store_number, status_code, TRY_CAST(response_body AS JSON) AS record,
         row_number() OVER (PARTITION BY store_number ORDER BY response_id)::INTEGER AS attempts
  FROM store_responses
)
WHERE status_code = 200 AND json_type(record) = 'OBJECT'
QUALIFY row_number() OVER (PARTITION BY store_number ORDER BY attempts) = 1
