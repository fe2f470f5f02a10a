SELECT CASE WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN 'status_' || status_code
            WHEN json_type(TRY_CAST(response_body AS JSON)) = 'OBJECT' THEN 'usable'
            ELSE 'bad_body' END AS outcome,
       count(*) AS n_answers, count(DISTINCT store_number) AS n_numbers
FROM store_responses
GROUP BY ALL
