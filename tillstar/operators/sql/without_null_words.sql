-- A table without its row_index, and with null words turned into nulls.
SELECT CASE WHEN lower(CAST(COLUMNS(*) AS VARCHAR)) NOT IN ('null', 'none', 'nan')
            THEN COLUMNS(*) END
FROM (SELECT COLUMNS(lambda name: name <> 'row_index') FROM $value)
