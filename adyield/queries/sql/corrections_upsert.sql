-- uses: corrected_interactions as ad_interactions, silver_job
SELECT * EXCLUDE (ingest_order, event_time, received_at, landing_url, correction_id), correction_id
FROM silver_job
