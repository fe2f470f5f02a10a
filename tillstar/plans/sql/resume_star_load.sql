SELECT table_name,
       CASE WHEN table_name IN ('dim_users', 'dim_card_details', 'dim_store_details') THEN 1
            ELSE 2 END AS finished_in_run,
       rows_published, rows_published AS distinct_keys
FROM {{explain_row_loss}}
