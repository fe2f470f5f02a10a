SELECT *, {{mixed_date raw_value}} AS mixed_date, {{iso_date raw_value}} AS iso_date
FROM (SELECT column_name, raw_value, count(*) AS n_rows FROM {{date_cells}} GROUP BY ALL)
