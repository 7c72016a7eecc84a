-- uses: priced_cents
WITH months AS (
    SELECT date_trunc('month', received_at)::DATE AS delivery_month, count(*) AS rows_received,
           row_number() OVER (ORDER BY delivery_month) AS step
    FROM ad_interactions
    GROUP BY delivery_month
), firsts AS (
    SELECT step, p.*
    FROM months JOIN priced_cents p ON date_trunc('month', received_at)::DATE <= delivery_month
    QUALIFY row_number() OVER (PARTITION BY step, user_id, ad_id ORDER BY ingest_order) = 1
), rebuilt AS (
    SELECT * FROM firsts
    WHERE age BETWEEN 18 AND 100 AND impressions > 0 AND clicks BETWEEN 0 AND impressions
), pairs AS (
    SELECT coalesce(b.step, a.step + 1) AS step, a.ingest_order AS before, b.ingest_order AS after,
           b.spend_cents
    FROM rebuilt a
    FULL JOIN rebuilt b ON b.step = a.step + 1
        AND a.user_id IS NOT DISTINCT FROM b.user_id AND a.ad_id IS NOT DISTINCT FROM b.ad_id
)
SELECT delivery_month, rows_received,
       count(after) FILTER (before IS NULL) AS inserted,
       count(*) FILTER (before <> after) AS replaced,
       count(before) FILTER (after IS NULL) AS removed,
       count(after) AS silver_rows,
       coalesce(sum(spend_cents), 0) / 100 AS silver_spend
FROM months LEFT JOIN pairs USING (step)
GROUP BY delivery_month, rows_received
