-- uses: segment_rows
WITH counted AS (
    SELECT date_trunc('week', event_time)::DATE AS week, dimension, segment, count(*) AS row_count,
           avg(roi_cents) / 100 AS mean
    FROM segment_rows
    WHERE event_time IS NOT NULL AND roi_cents IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY week, dimension) AS share FROM counted
), paired AS (
    SELECT coalesce(a.week, b.week + 7) AS week_start,
           coalesce(a.dimension, b.dimension) AS dimension,
           coalesce(a.segment, b.segment) AS segment, coalesce(a.share, 0) AS row_share,
           coalesce(b.share, 0) AS previous_share, a.mean AS mean_roi, b.mean AS previous_roi
    FROM shares a FULL JOIN shares b
      ON a.week = b.week + 7 AND a.dimension = b.dimension
     AND a.segment IS NOT DISTINCT FROM b.segment
)
SELECT *,
       (row_share - previous_share)
           * (coalesce(mean_roi, previous_roi) + coalesce(previous_roi, mean_roi)) / 2 AS mix_effect,
       coalesce(mean_roi - previous_roi, 0) * (row_share + previous_share) / 2 AS rate_effect
FROM paired
WHERE week_start IN (SELECT week FROM shares) AND week_start - 7 IN (SELECT week FROM shares)
