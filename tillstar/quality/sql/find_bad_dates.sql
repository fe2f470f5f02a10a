SELECT * FROM {{date_cells}} WHERE {{mixed_date raw_value}} IS NULL
