-- uses: ad_performance
SELECT row_number() OVER ranked AS position, ad_id, spend, revenue,
       sum(round(spend * 100)) OVER ranked / nullif(sum(round(spend * 100)) OVER (), 0)
           AS cumulative_spend_share,
       sum(revenue) OVER ranked / nullif(sum(revenue) OVER (), 0) AS cumulative_revenue_share
FROM ad_performance
WINDOW ranked AS (ORDER BY spend DESC, ad_id)
