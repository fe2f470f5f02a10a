-- The date in any known spelling; null if there is none.
list_transform([lower(trim($value, ' '))], lambda spelled:
  list_filter([CAST(CASE
    WHEN regexp_full_match(spelled, '\d{4}-\d\d?-\d\d?( ([01]?\d|2[0-3])(:[0-5]?\d){2})?')
      THEN try_strptime(split_part(spelled, ' ', 1), '%Y-%m-%d')
    WHEN regexp_full_match(spelled, '\d{4}/\d\d?/\d\d?') THEN try_strptime(spelled, '%Y/%m/%d')
    WHEN regexp_full_match(spelled, '\d\d?/\d\d?/\d{4}') THEN try_strptime(spelled, '%m/%d/%Y')
    WHEN regexp_full_match(spelled, '\d{8}') THEN try_strptime(spelled, '%Y%m%d')
    WHEN regexp_full_match(spelled, '\d{4} [a-z]+ \d\d?')
      THEN try_strptime(spelled, ['%Y %B %d', '%Y %b %d'])
    WHEN regexp_full_match(spelled, '[a-z]+ \d{4} \d\d?')
      THEN try_strptime(spelled, ['%B %Y %d', '%b %Y %d'])
    WHEN regexp_full_match(spelled, '\d\d? [a-z]+ \d{4}')
      THEN try_strptime(spelled, ['%d %B %Y', '%d %b %Y'])
    WHEN regexp_full_match(spelled, '[a-z]+ \d\d?, \d{4}')
      THEN try_strptime(spelled, ['%B %d, %Y', '%b %d, %Y'])
  END AS DATE)], lambda found: year(found) BETWEEN 1678 AND 2261)[1])[1]
