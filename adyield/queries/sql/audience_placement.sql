-- uses: segment_rows
WITH placed AS (
    SELECT age_group, gender, location, dimension AS lever, segment AS best_value,
           count(*) AS row_count, round_even(sum(roi_cents) / count(*), 0) / 100 + 0 AS avg_roi,
           sum(count(*)) OVER audience AS audience_rows,
           round_even(sum(sum(roi_cents)) OVER audience / audience_rows, 0) / 100 + 0 AS audience_roi
    FROM segment_rows
    WHERE dimension IN ('ad_platform', 'device_type', 'day_of_week')
      AND gender IS NOT NULL AND location IS NOT NULL AND roi_cents IS NOT NULL
    GROUP BY age_group, gender, location, dimension, segment
    WINDOW audience AS (PARTITION BY age_group, gender, location, dimension)
)
SELECT * EXCLUDE (audience_rows)
FROM placed
WHERE best_value IS NOT NULL AND row_count >= 10 AND row_count * 20 >= audience_rows
QUALIFY row_number() OVER (
    PARTITION BY age_group, gender, location, lever ORDER BY avg_roi DESC, best_value) = 1
