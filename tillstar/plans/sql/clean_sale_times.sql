SELECT date_uuid, date_timestamp, time_period FROM {{arrived_sale_times}}
