-- uses: committed_runs
WITH firsts AS (
    SELECT * REPLACE (nullif(engagement_score, 'NaN'::DOUBLE) AS engagement_score)
    FROM ad_snapshots JOIN committed_runs USING (run_ts)
    QUALIFY row_number() OVER (PARTITION BY run_ts, user_id, ad_id ORDER BY ingest_order) = 1
), compared AS (
    SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.ad_id, b.ad_id) AS ad_id,
           CASE WHEN a.run_ts IS NULL THEN 'added' WHEN b.run_ts IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           list_filter([
               if(a.age IS DISTINCT FROM b.age, 'age', NULL),
               if(a.gender IS DISTINCT FROM b.gender, 'gender', NULL),
               if(a.location IS DISTINCT FROM b.location, 'location', NULL),
               if(a.ad_category IS DISTINCT FROM b.ad_category, 'ad_category', NULL),
               if(a.ad_platform IS DISTINCT FROM b.ad_platform, 'ad_platform', NULL),
               if(a.ad_type IS DISTINCT FROM b.ad_type, 'ad_type', NULL),
               if(a.impressions IS DISTINCT FROM b.impressions, 'impressions', NULL),
               if(a.clicks IS DISTINCT FROM b.clicks, 'clicks', NULL),
               if(a.conversion IS DISTINCT FROM b.conversion, 'conversion', NULL),
               if(a.day_of_week IS DISTINCT FROM b.day_of_week, 'day_of_week', NULL),
               if(a.device_type IS DISTINCT FROM b.device_type, 'device_type', NULL),
               if(a.engagement_score IS DISTINCT FROM b.engagement_score, 'engagement_score', NULL)
           ], lambda name: name IS NOT NULL AND a.run_ts IS NOT NULL AND b.run_ts IS NOT NULL)
               AS changed_columns
    FROM (SELECT * FROM firsts WHERE recency = 2) a
    FULL JOIN (SELECT * FROM firsts WHERE recency = 1) b
        ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.ad_id IS NOT DISTINCT FROM b.ad_id
)
SELECT * FROM compared WHERE change_kind <> 'changed' OR len(changed_columns) > 0
