-- uses: gold_publish
SELECT 'bronze' AS layer, 'raw_campaigns' AS table_name, 1::BIGINT AS committed_snapshots,
       count(*) AS row_count
FROM ad_interactions
UNION ALL SELECT 'silver', 'clean_campaigns', 1, count(*) FROM clean_rows
UNION ALL SELECT 'gold', table_name, 1, row_count FROM gold_publish
