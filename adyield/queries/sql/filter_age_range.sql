SELECT ingest_order, age FROM ad_interactions WHERE age BETWEEN 18 AND 100
