WITH orphans AS (
  SELECT *, lower(regexp_replace(key_value, '[?. ]', '', 'g')) AS loose_key
  FROM {{stream_orphan_watch}}
  WHERE table_name IN ('dim_card_details', 'dim_store_details', 'dim_products')
), known AS (
  SELECT table_name, key_value AS suggested_key,
         lower(regexp_replace(key_value, '[?. ]', '', 'g')) AS loose_key
  FROM {{published_keys}}
)
SELECT table_name, key_value, suggested_key, orphan_rows
FROM orphans JOIN known USING (table_name, loose_key)
WHERE loose_key <> ''
QUALIFY count(*) OVER (PARTITION BY table_name, key_value) = 1
