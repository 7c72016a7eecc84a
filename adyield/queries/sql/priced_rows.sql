SELECT * REPLACE (CASE WHEN isfinite(engagement_score) THEN engagement_score END AS engagement_score),
       round_even(clicks * CASE ad_platform
           WHEN 'Facebook' THEN 1.72 WHEN 'Instagram' THEN 1.20
           WHEN 'Twitter' THEN 0.38 WHEN 'LinkedIn' THEN 5.26 ELSE 1.50
       END::DOUBLE * 100, 0) / 100 + 0 AS amount_spent,
       conversion * 50::DOUBLE AS conversion_value
FROM ad_interactions
