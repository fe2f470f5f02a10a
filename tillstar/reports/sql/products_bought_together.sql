WITH contents AS (
  SELECT date_uuid, product_code, count(*) OVER (PARTITION BY product_code) AS n_baskets
  FROM (SELECT DISTINCT date_uuid, product_code FROM {{priced_orders}} WHERE date_uuid IS NOT NULL)
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS n_together,
       a.n_baskets AS n_a, b.n_baskets AS n_b,
       count(*) * (SELECT count(DISTINCT date_uuid) FROM contents) / (a.n_baskets * b.n_baskets)
         AS lift
FROM contents a JOIN contents b ON a.date_uuid = b.date_uuid AND a.product_code < b.product_code
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
