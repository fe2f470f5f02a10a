SELECT date_uuid, date_timestamp, lead(date_uuid) OVER sales AS next_date_uuid,
       date_diff('second', date_timestamp, lead(date_timestamp) OVER sales) AS gap_seconds
FROM {{dim_date_times}}
WINDOW sales AS (ORDER BY date_timestamp, date_uuid)
