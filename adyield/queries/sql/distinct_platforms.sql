SELECT row_number() OVER (ORDER BY min(ingest_order))::INT AS position, ad_platform,
       min(ingest_order) AS first_ingest_order
FROM ad_interactions
GROUP BY ad_platform
