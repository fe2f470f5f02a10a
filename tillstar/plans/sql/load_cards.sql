WITH raw_cards AS (SELECT * EXCLUDE (file_id, page_number, line_number) FROM {{read_card_pdfs}})
SELECT * FROM {{dim_card_details}}
