-- uses: silver_job
SELECT ingest_order, ctr FROM silver_job
