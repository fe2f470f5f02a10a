WITH bodies AS (
  SELECT file_id, string_split(decode(file_body), chr(10) || '<< /Type /Page ')[2:] AS contents
  FROM card_pdf_files
  WHERE regexp_full_match(decode(file_body), '(?s)%PDF-.*%%EOF[[:space:]]*')
), pages AS (
  SELECT file_id, generate_subscripts(contents, 1) AS page_number, unnest(contents) AS content
  FROM bodies
), commands AS (
  SELECT file_id, page_number, unnest(string_split(content, chr(10))) AS command FROM pages
), cells AS (
  SELECT file_id, page_number, split_part(command, ' ', 5)::DOUBLE AS x,
         split_part(command, ' ', 6)::DOUBLE AS y,
         regexp_replace(regexp_extract(command, 'Td \((.*)\) Tj ET', 1), '\\(.)', '\1', 'g') AS cell
  FROM commands
  WHERE command LIKE 'BT %'
), placed AS (
  SELECT *, dense_rank() OVER (PARTITION BY file_id, page_number ORDER BY y DESC) - 1 AS line_number
  FROM cells
)
SELECT file_id, page_number::INTEGER AS page_number, line_number::INTEGER AS line_number,
       max(cell) FILTER (heading = 'card_number') AS card_number,
       max(cell) FILTER (heading = 'expiry_date') AS expiry_date,
       max(cell) FILTER (heading = 'card_provider') AS card_provider,
       max(cell) FILTER (heading = 'date_payment_confirmed') AS date_payment_confirmed
FROM placed
LEFT JOIN (SELECT file_id, page_number, x, cell AS heading FROM placed WHERE line_number = 0)
  USING (file_id, page_number, x)
WHERE line_number > 0
GROUP BY 1, 2, 3
