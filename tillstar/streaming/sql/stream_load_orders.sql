SELECT o.*, p.currency, p.order_value::DOUBLE AS order_value
FROM {{orders_table}} o LEFT JOIN {{priced_orders}} p USING (level_0)
