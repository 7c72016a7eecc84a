-- uses: silver_job
SELECT ingest_order, age, age_group FROM silver_job
