WITH RECURSIVE pairs AS (SELECT * FROM {{products_bought_together}}),
links AS (
  SELECT sender, receiver, n / sum(n) OVER (PARTITION BY sender) AS share,
         count(DISTINCT sender) OVER () AS n_products
  FROM (SELECT product_a AS sender, product_b AS receiver, n_together AS n FROM pairs
        UNION ALL SELECT product_b, product_a, n_together FROM pairs)
), scores (step, product_code, n_neighbours, score) AS (
  SELECT 0, sender, count(*), 1 / max(n_products) FROM links GROUP BY sender
  UNION ALL
  SELECT step + 1, receiver, count(*), 0.15::DOUBLE / max(n_products) + 0.85 * sum(score * share)
  FROM scores JOIN links ON sender = product_code
  WHERE step < 20
  GROUP BY step, receiver
)
SELECT product_code, n_neighbours, score FROM scores WHERE step = 20
