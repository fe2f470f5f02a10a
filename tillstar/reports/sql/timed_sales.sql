-- The priced orders that have a sale time.
SELECT *, year(date_timestamp)::INTEGER AS year, month(date_timestamp)::INTEGER AS month
FROM {{priced_orders}} JOIN {{dim_date_times}} USING (date_uuid)
