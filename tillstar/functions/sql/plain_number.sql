-- The finite number left when all but digits and points are deleted.
nullif(TRY_CAST(regexp_replace($value, '[^0-9.]', '', 'g') AS DOUBLE), 'inf'::DOUBLE)
