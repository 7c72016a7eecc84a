-- uses: priced_cents
WITH rates (name, rate_cents) AS (
    VALUES ('Facebook', 172), ('Instagram', 120), ('Twitter', 38), ('LinkedIn', 526)
)
SELECT ad_platform, name AS meant_platform, count(*) AS row_count,
       coalesce(sum(p.clicks), 0)::BIGINT AS clicks, sum(spend_cents) / 100 AS booked_spend,
       coalesce(sum(p.clicks), 0) * rate_cents / 100 AS proper_spend,
       (coalesce(sum(p.clicks), 0) * rate_cents - sum(spend_cents)) / 100 AS spend_gap
FROM priced_cents p
LEFT JOIN rates ON lower(name) = lower(regexp_extract(ad_platform, '^ *([A-Za-z]+) *$', 1))
WHERE ad_platform NOT IN (SELECT name FROM rates)
GROUP BY ad_platform, name, rate_cents
