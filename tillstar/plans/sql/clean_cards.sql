SELECT regexp_replace(card_number, '[?.]', '', 'g') AS card_number, expiry_date, card_provider,
       {{iso_date regexp_replace(date_payment_confirmed, '[?.]', '', 'g')}}
         AS date_payment_confirmed
FROM (SELECT DISTINCT * FROM {{without_null_words raw_cards}})
WHERE contains(expiry_date, '/')
