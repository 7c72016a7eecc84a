-- uses: silver_cents
WITH outcomes AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, ad_platform,
           sum(spend_cents) / 100 AS spend, sum(revenue_cents) / 100 AS revenue
    FROM silver_cents
    WHERE event_time IS NOT NULL AND ad_platform IS NOT NULL
    GROUP BY ALL
), received AS (
    SELECT * FROM (SELECT DISTINCT week_start FROM outcomes)
    JOIN priced_rows ON received_at < week_start
    QUALIFY row_number() OVER (PARTITION BY week_start, user_id, ad_id ORDER BY ingest_order) = 1
), advice AS (
    SELECT week_start, titled AS ad_platform,
           round_even(avg(round_even((conversion_value - amount_spent)
               / if(amount_spent = 0, 1, amount_spent) * 100 * 100, 0)), 0) / 100 + 0 AS known_roi,
           CASE WHEN known_roi > 200 THEN 'Increase Budget +30%'
                WHEN known_roi > 100 THEN 'Increase Budget +15%'
                WHEN known_roi > 50 THEN 'Maintain Budget' ELSE 'Reduce Budget -20%'
           END AS budget_recommendation
    FROM received JOIN title_cased ON spelling = received.ad_platform
    WHERE age BETWEEN 18 AND 100 AND impressions > 0 AND clicks BETWEEN 0 AND impressions
    GROUP BY week_start, titled
), recommended AS (
    SELECT *, spend * CASE budget_recommendation
                  WHEN 'Increase Budget +30%' THEN 1.3 WHEN 'Increase Budget +15%' THEN 1.15
                  WHEN 'Reduce Budget -20%' THEN 0.8 ELSE 1 END AS wanted
    FROM outcomes LEFT JOIN advice USING (week_start, ad_platform)
)
SELECT week_start, ad_platform, known_roi, budget_recommendation, spend, revenue,
       if(spend = 0, 0, wanted * sum(spend) OVER week / sum(wanted) OVER week) AS planned_spend,
       if(spend = 0, revenue, planned_spend * revenue / spend) AS projected_revenue
FROM recommended
WINDOW week AS (PARTITION BY week_start)
