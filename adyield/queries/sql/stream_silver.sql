-- uses: silver_job
SELECT * FROM silver_job
