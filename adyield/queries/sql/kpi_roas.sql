-- uses: silver_job
SELECT ingest_order, roas FROM silver_job
