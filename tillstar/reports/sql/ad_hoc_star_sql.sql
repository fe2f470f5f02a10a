WITH facts AS {{orders_table}}
SELECT trait, value, count(*) AS n_orders
FROM (
  SELECT 'store_type' AS trait, store_type AS value
  FROM facts JOIN {{dim_store_details}} USING (store_code)
  UNION ALL SELECT 'category', category FROM facts JOIN {{dim_products}} USING (product_code)
  UNION ALL SELECT 'user_country', country_code FROM facts JOIN {{dim_users}} USING (user_uuid)
  UNION ALL SELECT 'time_period', time_period FROM facts JOIN {{dim_date_times}} USING (date_uuid)
  UNION ALL
  SELECT 'card_provider', card_provider FROM facts JOIN {{dim_card_details}} USING (card_number)
)
GROUP BY ALL
