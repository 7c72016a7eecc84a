-- uses: first_rows, title_cased
SELECT r.* EXCLUDE (is_valid)
           REPLACE (upper(gender) AS gender, l.titled AS location, p.titled AS ad_platform)
FROM first_rows r
LEFT JOIN title_cased l ON l.spelling = r.location
LEFT JOIN title_cased p ON p.spelling = r.ad_platform
WHERE is_valid
