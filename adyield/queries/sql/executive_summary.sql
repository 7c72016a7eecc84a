-- uses: silver_cents, best_platform
SELECT unnest(range(1, 12))::INT AS position,
       unnest(['Total Campaigns', 'Total Ad Spend', 'Total Revenue', 'Total Profit', 'Overall ROI %',
               'Average CTR %', 'Average Conversion Rate %', 'Total Conversions',
               'Cost Per Conversion', 'Best Performing Platform', 'Recommended Action']) AS metric,
       unnest(texts) AS value
FROM (
    SELECT [count(*)::VARCHAR,
            format('${:,.2f}', coalesce(sum(spend_cents), 0) / 100),
            format('${:,.2f}', coalesce(sum(revenue_cents), 0) / 100),
            format('${:,.2f}', coalesce(sum(profit_cents), 0) / 100),
            format('{:.2f}%', round_even(avg(round(roi_percentage * 100)), 0) / 100 + 0),
            format('{:.2f}%', round_even(avg(round(ctr * 100)), 0) / 100 + 0),
            format('{:.2f}%', round_even(avg(round(conversion_rate * 100)), 0) / 100 + 0),
            coalesce(sum(conversion), 0)::VARCHAR,
            format('${:.2f}', round_even(avg(round(cost_per_conversion * 100)), 0) / 100 + 0),
            (SELECT ad_platform FROM best_platform),
            (SELECT budget_recommendation FROM best_platform)] AS texts
    FROM silver_cents
)
