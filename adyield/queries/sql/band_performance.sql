-- uses: silver_job
SELECT ingest_order, quality_score, performance_category FROM silver_job
