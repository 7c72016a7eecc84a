-- uses: silver_cents
SELECT ad_platform, device_type, count(*) AS row_count,
       round_even(avg(roi) FILTER (day_of_week = 'Monday'), 0) / 100 + 0 AS monday,
       round_even(avg(roi) FILTER (day_of_week = 'Tuesday'), 0) / 100 + 0 AS tuesday,
       round_even(avg(roi) FILTER (day_of_week = 'Wednesday'), 0) / 100 + 0 AS wednesday,
       round_even(avg(roi) FILTER (day_of_week = 'Thursday'), 0) / 100 + 0 AS thursday,
       round_even(avg(roi) FILTER (day_of_week = 'Friday'), 0) / 100 + 0 AS friday,
       round_even(avg(roi) FILTER (day_of_week = 'Saturday'), 0) / 100 + 0 AS saturday,
       round_even(avg(roi) FILTER (day_of_week = 'Sunday'), 0) / 100 + 0 AS sunday,
       round_even(avg(roi) FILTER (coalesce(day_of_week, '') NOT IN (
           'Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday')), 0)
           / 100 + 0 AS other_days
FROM (SELECT *, roi_cents::DOUBLE AS roi FROM silver_cents)
WHERE ad_platform IS NOT NULL AND device_type IS NOT NULL
GROUP BY ad_platform, device_type
