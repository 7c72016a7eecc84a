-- uses: title_cased
SELECT user_id, event_time, ingest_order, titled AS ad_platform,
       greatest(coalesce(conversion, 0), 0) AS conversions
FROM ad_interactions r JOIN title_cased ON spelling = r.ad_platform
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND (clicks > 0 OR conversion > 0)
QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, event_time ORDER BY ingest_order) = 1
