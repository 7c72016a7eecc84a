-- uses: segment_rows
WITH counted AS (
    SELECT dimension, segment, count(*) AS n, count(*) FILTER (conversion > 0) AS k,
           sum(n) OVER (PARTITION BY dimension) - n AS m,
           sum(k) OVER (PARTITION BY dimension) - k AS j,
           (k + j) / (n + m) AS pooled
    FROM segment_rows
    WHERE segment IS NOT NULL AND conversion IS NOT NULL
    GROUP BY dimension, segment
)
SELECT dimension, segment, n AS row_count, k / n AS converting_share, j / nullif(m, 0) AS rest_share,
       CASE WHEN m > 0 AND pooled > 0 AND pooled < 1
           THEN (k / n - j / m) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)) END AS z_score,
       CASE WHEN z_score > 1.96 THEN 'better' WHEN z_score < -1.96 THEN 'worse' ELSE 'unclear' END
           AS verdict
FROM counted
