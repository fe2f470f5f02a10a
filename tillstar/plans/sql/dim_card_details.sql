SELECT * FROM (SELECT DISTINCT * FROM {{clean_cards}})
WHERE card_number IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY card_number) = 1
