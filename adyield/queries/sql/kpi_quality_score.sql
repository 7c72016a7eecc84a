-- uses: silver_job
SELECT ingest_order, quality_score FROM silver_job
