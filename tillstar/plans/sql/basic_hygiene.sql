SELECT * FROM {{tidying_effect raw_users}}
UNION ALL SELECT * FROM {{tidying_effect raw_cards}}
UNION ALL SELECT * FROM {{tidying_effect raw_stores}}
UNION ALL SELECT * FROM {{tidying_effect raw_products}}
UNION ALL SELECT * FROM {{tidying_effect raw_sale_times}}
UNION ALL SELECT * FROM {{tidying_effect raw_orders}}
