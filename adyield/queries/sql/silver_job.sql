-- uses: clean_rows
WITH rates AS (
    SELECT *,
           round_even(clicks / impressions * 100 * 100, 0) / 100 + 0 AS ctr,
           round_even(conversion / if(clicks = 0, 1, clicks) * 100 * 100, 0) / 100 + 0
               AS conversion_rate,
           round_even(amount_spent / if(clicks = 0, 1, clicks) * 100, 0) / 100 + 0 AS cost_per_click,
           round_even(amount_spent / if(conversion = 0, 1, conversion) * 100, 0) / 100 + 0
               AS cost_per_conversion,
           round_even(conversion_value / if(amount_spent = 0, 1, amount_spent) * 100, 0) / 100 + 0
               AS roas,
           round_even((conversion_value - amount_spent) / if(amount_spent = 0, 1, amount_spent)
                      * 100 * 100, 0) / 100 + 0 AS roi_percentage,
           round_even((conversion_value - amount_spent) * 100, 0) / 100 + 0 AS profit
    FROM clean_rows
), scored AS (
    SELECT *,
           round_even((ctr * 0.3 + conversion_rate * 0.4 + engagement_score * 100 * 0.3) * 100, 0)
               / 100 + 0 AS quality_score
    FROM rates
)
SELECT *,
       CASE WHEN roi_percentage <= 0 THEN 'Loss' WHEN roi_percentage <= 100 THEN 'Low ROI'
            WHEN roi_percentage <= 300 THEN 'Good ROI' WHEN roi_percentage > 300 THEN 'Excellent ROI'
       END AS roi_category,
       CASE WHEN quality_score <= 0 THEN NULL WHEN quality_score <= 20 THEN 'Poor'
            WHEN quality_score <= 40 THEN 'Fair' WHEN quality_score <= 60 THEN 'Good'
            WHEN quality_score <= 100 THEN 'Excellent'
       END AS performance_category,
       CASE WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35' WHEN age <= 45 THEN '36-45'
            WHEN age <= 55 THEN '46-55' ELSE '56+'
       END AS age_group,
       CASE WHEN amount_spent <= 0 THEN NULL WHEN amount_spent <= 5 THEN 'Low'
            WHEN amount_spent <= 10 THEN 'Medium' WHEN amount_spent <= 20 THEN 'High'
            ELSE 'Very High'
       END AS spending_tier
FROM scored
