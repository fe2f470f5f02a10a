WITH weights AS (
  SELECT row_index,
         nullif(if(parts.in_grams, parts.amount / 1000, parts.amount * parts.packs), 'inf'::DOUBLE)
           AS weight_kg,
         nullif(parts.amount * parts.packs / if(parts.in_grams, 1000, 1), 'inf'::DOUBLE)
           AS corrected_kg
  FROM (SELECT row_index, {{weight_parts weight}} AS parts FROM raw_products)
)
SELECT row_index, weight_kg, {{weight_class weight_kg}} AS weight_class, corrected_kg,
       CASE WHEN corrected_kg IS NOT NULL THEN {{weight_class corrected_kg}} END AS corrected_class
FROM weights
