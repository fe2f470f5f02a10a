WITH sales AS (
  SELECT *, date_timestamp::DATE AS sale_date
  FROM {{orders_table}} JOIN {{dim_date_times}} USING (date_uuid)
), cards AS (
  SELECT card_number,
         last_day(TRY_CAST('20' || expiry_date[4:5] || '-' || expiry_date[1:2] || '-01' AS DATE))
           AS valid_until
  FROM {{dim_card_details}}
  WHERE regexp_full_match(expiry_date, '\d\d/\d\d')
)
SELECT level_0, 'before_join' AS broken_rule, sale_date, join_date AS limit_date
FROM sales JOIN {{dim_users}} USING (user_uuid) WHERE sale_date < join_date
UNION ALL SELECT level_0, 'before_opening', sale_date, opening_date
FROM sales JOIN {{dim_store_details}} USING (store_code) WHERE sale_date < opening_date
UNION ALL SELECT level_0, 'before_listing', sale_date, date_added
FROM sales JOIN {{dim_products}} USING (product_code) WHERE sale_date < date_added
UNION ALL SELECT level_0, 'card_expired', sale_date, valid_until
FROM sales JOIN cards USING (card_number) WHERE sale_date > valid_until
