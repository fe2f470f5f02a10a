-- Putting the file in front of each number lets the rules of a load see every file on its own.
WITH stored AS (SELECT * FROM {{dim_card_details}}),
prepared AS (
  WITH raw_cards AS (
    SELECT file_id || ':' || card_number AS card_number, expiry_date, card_provider,
           date_payment_confirmed
    FROM {{read_card_pdfs}}
    WHERE lower(card_number) NOT IN ('null', 'none', 'nan')
  )
  SELECT * REPLACE (substr(card_number, instr(card_number, ':') + 1) AS card_number),
         split_part(card_number, ':', 1)::BIGINT AS source_file_id
  FROM {{dim_card_details}}
)
SELECT merged.*
FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM prepared) merged
LEFT JOIN card_pdf_files ON file_id = source_file_id
QUALIFY row_number() OVER (PARTITION BY card_number
                           ORDER BY received_at DESC NULLS LAST, file_id DESC) = 1
