-- G stands for one optional hyphen or white-space character.
coalesce(regexp_full_match($value, replace(
  '(\(?(0(0|11)\)?G\(?|\+)44\)?G(\(?0\)?G)?|\(?0)'
  || '(\d{5}\)?G\d{4,5}|\d{4}\)?G(\d{5}|\d{3}G\d{3})|\d{3}\)?G\d{3}G\d{3,4}|\d{2}\)?G\d{4}G\d{4})'
  || '(G(x|ext\.?|#)\d{3,4})?',
  'G', '[[:space:]-]?')), false)
