WITH records AS (
  SELECT *, coalesce(left(product_price, 1), '£') AS currency, {{weight_parts weight}} AS parts
  FROM (SELECT DISTINCT * FROM {{without_null_words raw_products}}
        WHERE list_count(list_value(*COLUMNS(*))) > 0)
), weighed AS (
  SELECT *, nullif(CASE WHEN parts.in_grams THEN parts.amount / 1000
                        ELSE parts.amount * parts.packs END, 'inf'::DOUBLE) AS kg
  FROM records
)
SELECT product_code, product_name, {{plain_number product_price}} AS product_price, currency,
       kg AS weight, {{weight_class kg}} AS weight_class, category, ean,
       {{iso_date date_added}} AS date_added, product_uuid,
       lower(removed) IS DISTINCT FROM 'removed' AS still_available
FROM weighed
WHERE currency IN ('£', '€', '$')
