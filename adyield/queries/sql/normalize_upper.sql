SELECT ingest_order, upper(gender) AS gender FROM ad_interactions
