-- uses: segment_figures
SELECT dimension, segment, avg_roi
FROM segment_figures
WHERE dimension IN ('age_group', 'gender', 'location') AND avg_roi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY avg_roi DESC, segment) = 1
