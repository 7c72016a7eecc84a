-- uses: ad_performance
WITH ads AS (
    SELECT ad_id, spend, revenue, pow(greatest(revenue, 0) / spend, 2) AS pull
    FROM ad_performance
    WHERE spend > 0
), bends AS (
    SELECT level, (SELECT sum(spend * (least(greatest(level * pull, 0.8), 1.3) - 1)) FROM ads) AS excess
    FROM (SELECT DISTINCT unnest([0.8 / pull, 1.3 / pull]) AS level FROM ads WHERE pull > 0)
), solution AS (
    SELECT max(level) FILTER (excess < 0) AS low, max(excess) FILTER (excess < 0) AS under,
           min(level) FILTER (excess >= 0) AS high, min(excess) FILTER (excess >= 0) AS above,
           coalesce(low - (high - low) * under / (above - under), low, 0) AS best
    FROM bends
)
SELECT *, greatest(revenue, 0) * sqrt(new_budget / spend) AS expected_revenue
FROM (
    SELECT ad_id, spend, revenue,
           spend * least(greatest((SELECT best FROM solution) * pull, 0.8), 1.3) AS new_budget
    FROM ads
)
