WITH deciding AS (
    SELECT * FROM ad_corrections
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ad_id ORDER BY issued_at DESC, correction_id DESC) = 1
), records AS (
    SELECT r.* FROM main.ad_interactions r
    ANTI JOIN deciding d
        ON r.user_id IS NOT DISTINCT FROM d.user_id AND r.ad_id IS NOT DISTINCT FROM d.ad_id
    UNION ALL BY NAME
    SELECT * EXCLUDE (issued_at, change_type) FROM deciding WHERE change_type = 'upsert'
)
SELECT * REPLACE (row_number() OVER (ORDER BY ingest_order, correction_id) AS ingest_order)
FROM records
