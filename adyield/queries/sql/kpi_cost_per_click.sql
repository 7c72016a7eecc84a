-- uses: silver_job
SELECT ingest_order, cost_per_click FROM silver_job
