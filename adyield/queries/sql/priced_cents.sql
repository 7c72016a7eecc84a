-- uses: priced_rows
SELECT *,
       coalesce(round(amount_spent * 100)::BIGINT, 0) AS spend_cents,
       coalesce(round(conversion_value * 100)::BIGINT, 0) AS revenue_cents,
       coalesce(conversion, 0) AS conversions
FROM priced_rows
