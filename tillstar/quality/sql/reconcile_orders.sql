SELECT if(o.date_uuid IS NULL, 'absent', if(t.date_uuid IS NULL, 'orphan', 'matched'))
         AS date_status,
       if(o.user_uuid IS NULL, 'absent', if(u.user_uuid IS NULL, 'orphan', 'matched'))
         AS user_status,
       if(o.card_number IS NULL, 'absent', if(c.card_number IS NULL, 'orphan', 'matched'))
         AS card_status,
       if(o.store_code IS NULL, 'absent', if(s.store_code IS NULL, 'orphan', 'matched'))
         AS store_status,
       if(o.product_code IS NULL, 'absent', if(p.product_code IS NULL, 'orphan', 'matched'))
         AS product_status,
       count(*) AS n_orders, coalesce(sum(product_quantity), 0)::BIGINT AS units
FROM {{orders_table}} o
LEFT JOIN {{dim_date_times}} t ON t.date_uuid = o.date_uuid
LEFT JOIN {{dim_users}} u ON u.user_uuid = o.user_uuid
LEFT JOIN {{dim_card_details}} c ON c.card_number = o.card_number
LEFT JOIN {{dim_store_details}} s ON s.store_code = o.store_code
LEFT JOIN {{dim_products}} p ON p.product_code = o.product_code
GROUP BY ALL
