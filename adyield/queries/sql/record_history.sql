-- uses: committed_exports
WITH firsts AS (
    SELECT * EXCLUDE (ingest_order, run_ts, committed_at)
             REPLACE (if(isnan(engagement_score), NULL, engagement_score) AS engagement_score)
    FROM committed_exports
    QUALIFY row_number() OVER (PARTITION BY run_ts, user_id, ad_id ORDER BY ingest_order) = 1
), stretches AS (
    SELECT *, recency - row_number() OVER (
               PARTITION BY user_id, ad_id, age, gender, location, ad_category, ad_platform, ad_type,
                            impressions, clicks, conversion, day_of_week, device_type,
                            engagement_score
               ORDER BY recency) AS stretch
    FROM firsts
), versions AS (
    SELECT * EXCLUDE (recency), max(recency) AS began, min(recency) - 1 AS ended
    FROM stretches GROUP BY ALL
)
SELECT v.* EXCLUDE (stretch, began, ended),
       (row_number() OVER (PARTITION BY user_id, ad_id ORDER BY began DESC))::INT AS version_no,
       opening.run_ts AS valid_from, closing.run_ts AS valid_to
FROM versions v
JOIN committed_runs opening ON opening.recency = began
LEFT JOIN committed_runs closing ON closing.recency = ended
