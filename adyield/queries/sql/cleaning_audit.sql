-- uses: rejected_rows, clean_rows
SELECT (SELECT count(*) FROM ad_interactions) AS input_rows,
       count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
       count(*) FILTER (reason = 'bad_age') AS bad_age,
       count(*) FILTER (reason = 'no_impressions') AS no_impressions,
       count(*) FILTER (reason = 'bad_clicks') AS bad_clicks,
       count(*) FILTER (reason = 'negative_spend') AS negative_spend,
       count(*) AS removed_rows,
       (SELECT count(*) FROM clean_rows) AS remaining_rows
FROM rejected_rows
