WITH compared AS (
  SELECT coalesce(a.product_code, b.product_code) AS product_code,
         CASE WHEN a.product_code IS NULL THEN 'added' WHEN b.product_code IS NULL THEN 'removed'
              ELSE 'changed' END AS change_type,
         concat_ws(',',
           CASE WHEN a.category IS DISTINCT FROM b.category THEN 'category' END,
           CASE WHEN a.currency IS DISTINCT FROM b.currency THEN 'currency' END,
           CASE WHEN a.date_added IS DISTINCT FROM b.date_added THEN 'date_added' END,
           CASE WHEN a.ean IS DISTINCT FROM b.ean THEN 'ean' END,
           CASE WHEN a.product_name IS DISTINCT FROM b.product_name THEN 'product_name' END,
           CASE WHEN round(a.product_price, 6) IS DISTINCT FROM round(b.product_price, 6)
                THEN 'product_price' END,
           CASE WHEN a.product_uuid IS DISTINCT FROM b.product_uuid THEN 'product_uuid' END,
           CASE WHEN a.still_available IS DISTINCT FROM b.still_available THEN 'still_available' END,
           CASE WHEN round(a.weight, 6) IS DISTINCT FROM round(b.weight, 6) THEN 'weight' END,
           CASE WHEN a.weight_class IS DISTINCT FROM b.weight_class THEN 'weight_class' END
         ) AS differing,
         a.product_price AS old_price, b.product_price AS new_price
  FROM {{dim_products}} a FULL JOIN {{load_products}} b ON a.product_code = b.product_code
)
SELECT product_code, change_type,
       CASE WHEN change_type = 'changed' THEN differing END AS changed_columns, old_price, new_price
FROM compared
WHERE differing <> ''
