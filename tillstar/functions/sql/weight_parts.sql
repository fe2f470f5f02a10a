-- A weight text as its pack count, its amount and whether that is in grams; null if unreadable.
list_filter(list_transform(
  list_transform([string_split(regexp_replace(replace($value, ' ', ''), '\.$', ''), 'x')],
                 lambda pieces: CASE WHEN len(pieces) = 1 THEN ['1'] || pieces ELSE pieces END),
  lambda pack: CASE
    WHEN regexp_full_match(pack[1], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     AND regexp_full_match(pack[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?(kg|g|ml)?')
    THEN struct_pack(
      packs := abs(TRY_CAST(pack[1] AS DOUBLE)),
      amount := abs(TRY_CAST(rtrim(pack[2], 'kgml') AS DOUBLE)),
      in_grams := regexp_matches(pack[2], '[^k]g$|ml$'))
  END), lambda part: part.packs > 0 AND isfinite(part.packs) AND isfinite(part.amount))[1]
