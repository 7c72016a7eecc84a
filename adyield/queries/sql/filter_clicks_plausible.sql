SELECT ingest_order, impressions, clicks FROM ad_interactions WHERE clicks <= impressions
