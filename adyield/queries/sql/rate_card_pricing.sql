SELECT ingest_order, r.ad_platform, event_time, clicks, rate_id, coalesce(c.cpc_rate, 1.5) AS cpc_rate,
       round_even(clicks * coalesce(c.cpc_rate, 1.5) * 100, 0) / 100 + 0 AS amount_spent
FROM ad_interactions r
LEFT JOIN (SELECT * FROM rate_cards WHERE isfinite(cpc_rate) AND cpc_rate >= 0) c
    ON c.ad_platform = r.ad_platform AND valid_from <= event_time::DATE
QUALIFY row_number() OVER (PARTITION BY ingest_order ORDER BY valid_from DESC, rate_id DESC) = 1
