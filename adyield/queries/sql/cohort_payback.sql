-- uses: silver_cents
WITH placed AS (
    SELECT *, date_trunc('week', first_value(event_time) OVER own)::DATE AS cohort_week,
           first_value(ad_platform) OVER own AS first_platform
    FROM silver_cents
    WHERE user_id IS NOT NULL AND ad_platform IS NOT NULL AND event_time IS NOT NULL
    WINDOW own AS (PARTITION BY user_id ORDER BY event_time, ingest_order)
), sizes AS (
    SELECT cohort_week, first_platform, count(DISTINCT user_id) AS cohort_users
    FROM placed GROUP BY ALL
), weeks AS (
    SELECT cohort_week, first_platform, ((event_time::DATE - cohort_week) // 7)::INT AS week_no,
           count(DISTINCT user_id) AS active_users, sum(spend_cents) AS spent,
           sum(revenue_cents) AS earned
    FROM placed GROUP BY ALL
)
SELECT cohort_week, first_platform, week_no, cohort_users, active_users,
       active_users / cohort_users AS retention, spent / 100 AS spend, earned / 100 AS revenue,
       sum(earned - spent) OVER (PARTITION BY cohort_week, first_platform ORDER BY week_no)
           / 100 / cohort_users AS profit_per_user
FROM weeks JOIN sizes USING (cohort_week, first_platform)
