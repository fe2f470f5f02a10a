SELECT * REPLACE (lower(date_uuid) AS date_uuid), {{is_uuid date_uuid}} AS fits
FROM {{clean_sale_times}}
