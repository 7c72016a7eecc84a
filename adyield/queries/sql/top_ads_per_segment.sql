-- uses: silver_cents
WITH ads AS (
    SELECT ad_platform, age_group, ad_id, sum(conversions)::BIGINT AS conversions,
           sum(spend_cents) AS spent, sum(profit_cents) AS gained
    FROM silver_cents
    WHERE ad_platform IS NOT NULL AND ad_id IS NOT NULL
    GROUP BY ad_platform, age_group, ad_id
)
SELECT ad_platform, age_group,
       row_number() OVER (segment ORDER BY gained DESC, ad_id)::INT AS position,
       ad_id, conversions, spent / 100 AS spend, gained / 100 AS total_profit,
       spent / nullif(sum(spent) OVER segment, 0) AS spend_share
FROM ads
WINDOW segment AS (PARTITION BY ad_platform, age_group)
QUALIFY position <= 5
