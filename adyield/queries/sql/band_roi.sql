-- uses: silver_job
SELECT ingest_order, roi_percentage, roi_category FROM silver_job
