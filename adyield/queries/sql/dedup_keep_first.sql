SELECT min(ingest_order) AS ingest_order, user_id, ad_id FROM ad_interactions GROUP BY user_id, ad_id
