-- uses: platform_performance
WITH repriced AS (
    SELECT rate_pct, conversion_worth, ad_platform,
           round_even(amount_spent * (rate_pct / 100) * 100, 0) / 100 AS spent,
           conversion * conversion_worth - spent AS gained
    FROM (SELECT *, unnest([25, 50, 75]) AS conversion_worth
          FROM (SELECT *, unnest([50, 100, 150]) AS rate_pct FROM clean_rows))
), platforms AS (
    SELECT rate_pct, conversion_worth, ad_platform,
           sum(round(spent * 100)) / 100 AS total_spend,
           coalesce(sum(round_even(gained * 100, 0)), 0) / 100 AS total_profit,
           round_even(avg(round_even(gained / if(spent = 0, 1, spent) * 100 * 100, 0)), 0) AS roi,
           CASE WHEN roi > 20000 THEN 'Increase Budget +30%'
                WHEN roi > 10000 THEN 'Increase Budget +15%'
                WHEN roi > 5000 THEN 'Maintain Budget' ELSE 'Reduce Budget -20%' END AS advice
    FROM repriced
    GROUP BY rate_pct, conversion_worth, ad_platform
)
SELECT rate_pct, conversion_worth, ad_platform, p.total_spend, p.total_profit,
       roi / 100 + 0 AS avg_roi, advice AS budget_recommendation,
       round_even(roi * 1000 / nullif(sum(roi) OVER (PARTITION BY rate_pct, conversion_worth), 0), 0)
           / 10 + 0 AS suggested_budget_allocation_pct,
       advice <> today.budget_recommendation AS advice_changed
FROM platforms p JOIN platform_performance today USING (ad_platform)
