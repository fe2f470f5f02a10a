regexp_full_match($value, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
