-- uses: export_records as ad_interactions, priced_cents
SELECT file_name, count(ingest_order) AS loaded_rows, lines - count(ingest_order) AS unreadable_lines,
       coalesce(sum(spend_cents), 0) / 100 AS spend, coalesce(sum(revenue_cents), 0) / 100 AS revenue
FROM (
    SELECT file_name, count(*) FILTER (line_no <> 1 AND line_text <> '') AS lines
    FROM export_lines
    GROUP BY file_name
)
LEFT JOIN priced_cents USING (file_name)
GROUP BY file_name, lines
