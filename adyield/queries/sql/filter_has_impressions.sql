SELECT ingest_order, impressions FROM ad_interactions WHERE impressions > 0
