-- uses: silver_job
SELECT ingest_order, cost_per_conversion FROM silver_job
