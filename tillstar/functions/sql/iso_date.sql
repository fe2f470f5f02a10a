-- The date if it is spelled year-month-day.
CASE WHEN regexp_full_match($value, ' *\d{4}-\d\d?-\d\d? *')
      AND year(TRY_CAST($value AS DATE)) BETWEEN 1678 AND 2261
     THEN TRY_CAST($value AS DATE) END
