SELECT row_number() OVER (ORDER BY ingest_order)::INT AS position, *
FROM ad_interactions
ORDER BY ingest_order
LIMIT 5
