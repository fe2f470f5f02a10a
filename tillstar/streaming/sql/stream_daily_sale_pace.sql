SELECT date_timestamp::DATE AS sale_date, count(*) AS n_sales, min(date_timestamp) AS first_sale,
       max(date_timestamp) AS last_sale,
       date_diff('second', min(date_timestamp), max(date_timestamp)) / nullif(count(*) - 1, 0)
         AS mean_gap_seconds
FROM (SELECT DISTINCT date_uuid, date_timestamp FROM {{typed_sale_times}} WHERE fits)
GROUP BY 1
