WITH orders AS (SELECT product_quantity FROM {{clean_orders}}),
stores AS (SELECT staff_numbers, longitude, latitude FROM {{clean_stores}}),
products AS (SELECT product_price, weight FROM {{clean_products}}),
numbers AS (
  SELECT column_name, raw_value::DOUBLE AS v
  FROM (SELECT * FROM {{table_cells orders}}
        UNION ALL SELECT * FROM {{table_cells stores}}
        UNION ALL SELECT * FROM {{table_cells products}})
)
SELECT column_name, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_dev,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM numbers
GROUP BY ALL
