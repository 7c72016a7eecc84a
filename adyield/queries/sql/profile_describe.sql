-- uses: profile_job
SELECT * EXCLUDE (position, data_type, row_count, column_count)
FROM profile_job
WHERE data_type IN ('bigint', 'double')
