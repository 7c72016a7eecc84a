-- uses: silver_job
SELECT ingest_order, roi_percentage FROM silver_job
