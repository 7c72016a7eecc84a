-- uses: committed_exports as ad_interactions, priced_rows, title_cased
WITH firsts AS (
    SELECT * FROM priced_rows
    QUALIFY row_number() OVER (PARTITION BY run_ts, user_id, ad_id ORDER BY ingest_order) = 1
), platforms AS (
    SELECT run_ts, recency, titled, sum(round(amount_spent * 100)) / 100 AS total_spend,
           round_even(avg(round_even((conversion_value - amount_spent)
               / if(amount_spent = 0, 1, amount_spent) * 100 * 100, 0)), 0) AS roi_cents,
           CASE WHEN roi_cents > 20000 THEN 'Increase Budget +30%'
                WHEN roi_cents > 10000 THEN 'Increase Budget +15%'
                WHEN roi_cents > 5000 THEN 'Maintain Budget' ELSE 'Reduce Budget -20%' END AS advice
    FROM firsts JOIN title_cased ON spelling = ad_platform
    WHERE age BETWEEN 18 AND 100 AND impressions > 0 AND clicks BETWEEN 0 AND impressions
    GROUP BY run_ts, recency, titled
)
SELECT run_ts, titled AS ad_platform, total_spend, roi_cents / 100 + 0 AS avg_roi,
       advice AS budget_recommendation,
       round_even(roi_cents * 1000 / nullif(sum(roi_cents) OVER (PARTITION BY run_ts), 0), 0) / 10 + 0
           AS suggested_budget_allocation_pct,
       lag(advice) OVER (PARTITION BY titled ORDER BY recency DESC) AS previous_recommendation,
       coalesce(advice <> previous_recommendation, false) AS advice_changed
FROM platforms
