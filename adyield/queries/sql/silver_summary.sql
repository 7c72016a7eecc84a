-- uses: silver_job
SELECT count(*) AS row_count, 31 AS column_count, 12 AS columns_added,
       avg(roi_percentage) AS avg_roi, avg(ctr) AS avg_ctr,
       avg(conversion_rate) AS avg_conversion_rate
FROM silver_job
