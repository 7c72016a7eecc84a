-- uses: priced_rows
SELECT *
FROM (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (ingest_order, amount_spent, conversion_value))) AS '\0'
    FROM priced_rows
)
UNPIVOT (missing_count FOR column_name IN (COLUMNS(*)))
