-- uses: silver_job
SELECT ingest_order, profit FROM silver_job
