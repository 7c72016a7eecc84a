-- uses: export_fields
WITH parsed AS (
    SELECT *,
           list_transform(f, lambda t: CASE WHEN regexp_full_match(t, ' *[+-]?[0-9]+(\.0)? *')
               THEN try_cast(split_part(trim(t), '.', 1) AS BIGINT) END) AS n,
           CASE WHEN regexp_full_match(f[14], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               THEN try_cast(trim(f[14]) AS DOUBLE) END AS score
    FROM export_fields
)
SELECT *,
       CASE WHEN f[3] IS NOT NULL AND n[3] IS NULL THEN 'age'
            WHEN f[9] IS NOT NULL AND n[9] IS NULL THEN 'impressions'
            WHEN f[10] IS NOT NULL AND n[10] IS NULL THEN 'clicks'
            WHEN f[11] IS NOT NULL AND n[11] IS NULL THEN 'conversion'
            WHEN f[14] IS NOT NULL AND isfinite(score) IS NOT TRUE THEN 'engagement_score'
       END AS bad_number
FROM parsed
