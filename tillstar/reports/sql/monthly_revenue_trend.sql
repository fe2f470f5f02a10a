WITH sold AS (
  SELECT currency, year * 12 + month - 1 AS period, round(sum(order_value), 2) AS amount
  FROM {{timed_sales}} GROUP BY ALL
), calendar AS (
  SELECT currency, unnest(generate_series(min(period), max(period))) AS period
  FROM sold GROUP BY currency
), months AS (
  SELECT currency, (period // 12)::INTEGER AS year, (period % 12 + 1)::INTEGER AS month,
         coalesce(amount, 0) AS amount
  FROM calendar LEFT JOIN sold USING (currency, period)
)
SELECT m.currency, m.year, m.month, m.amount::DOUBLE AS revenue,
       (sum(m.amount) OVER (PARTITION BY m.currency, m.year ORDER BY m.month))::DOUBLE
         AS year_to_date,
       p.amount::DOUBLE AS prior_year_revenue,
       m.amount::DOUBLE / nullif(p.amount::DOUBLE, 0) AS growth_ratio,
       row_number() OVER (PARTITION BY m.currency, m.year ORDER BY m.amount DESC, m.month) = 1
         AS is_best_month
FROM months m
LEFT JOIN months p ON (p.currency, p.year + 1, p.month) = (m.currency, m.year, m.month)
