-- uses: silver_job
SELECT *,
       round(amount_spent * 100)::BIGINT AS spend_cents,
       coalesce(round(conversion_value * 100)::BIGINT, 0) AS revenue_cents,
       coalesce(round(profit * 100)::BIGINT, 0) AS profit_cents,
       round(roi_percentage * 100)::BIGINT AS roi_cents,
       coalesce(conversion, 0) AS conversions
FROM silver_job
