-- uses: title_cased
SELECT ingest_order, l.titled AS location, p.titled AS ad_platform
FROM ad_interactions r
LEFT JOIN title_cased l ON l.spelling = r.location
LEFT JOIN title_cased p ON p.spelling = r.ad_platform
