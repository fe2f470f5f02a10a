WITH raw_stores AS (SELECT * EXCLUDE (store_number, attempts) FROM {{fetch_store_records}})
SELECT * FROM {{dim_store_details}}
