-- uses: customer_portfolio
SELECT year, drop_bps, rank_limit, count(*) FILTER (flagged) AS flagged_customers,
       sum(if(flagged, revenue, 0)) AS flagged_revenue,
       flagged_revenue / nullif(sum(revenue), 0) AS flagged_share
FROM (
    SELECT *, revenue_rank <= rank_limit AND margin_change_bps < -drop_bps AS flagged
    FROM (
        SELECT *, unnest([10, 100, 1000, 10000]) AS rank_limit
        FROM (SELECT *, unnest([250, 500, 1000]) AS drop_bps FROM customer_portfolio)
    )
)
GROUP BY year, drop_bps, rank_limit
