WITH documents AS (
  SELECT file_id, TRY_CAST(file_body AS JSON) AS document FROM sale_time_files
), members AS (
  SELECT file_id, json_type(document) = 'ARRAY' AS is_list, member.key AS outer_key,
         member.value AS content
  FROM documents, json_each(document) member
  QUALIFY bool_and(member.type = 'OBJECT') OVER (PARTITION BY file_id)
), cells AS (
  SELECT file_id, CASE WHEN is_list THEN outer_key ELSE cell.key END AS row_label,
         CASE WHEN is_list THEN cell.key ELSE outer_key END AS field, cell.value ->> '$' AS text
  FROM members, json_each(content) cell
  UNION ALL
  SELECT file_id, outer_key, NULL, NULL FROM members WHERE is_list
)
SELECT file_id, row_label,
       max(text) FILTER (field = 'timestamp') AS time_of_day,
       max(text) FILTER (field = 'month') AS sale_month,
       max(text) FILTER (field = 'year') AS sale_year,
       max(text) FILTER (field = 'day') AS sale_day,
       max(text) FILTER (field = 'time_period') AS time_period,
       max(text) FILTER (field = 'date_uuid') AS date_uuid
FROM cells
GROUP BY file_id, row_label
