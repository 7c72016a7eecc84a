-- uses: silver_job
SELECT ingest_order, conversion_rate FROM silver_job
