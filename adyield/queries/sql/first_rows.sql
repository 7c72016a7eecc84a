-- uses: priced_rows
SELECT *,
       coalesce(age BETWEEN 18 AND 100 AND impressions > 0 AND clicks <= impressions
                AND amount_spent >= 0, false) AS is_valid
FROM priced_rows
WHERE ingest_order IN (SELECT min(ingest_order) FROM priced_rows GROUP BY user_id, ad_id)
