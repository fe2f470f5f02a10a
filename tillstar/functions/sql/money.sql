-- The exact sum of a value, to two places.
CAST(round(sum($value), 2) AS DOUBLE)
