-- uses: customer_profitability_monthly, region_revenue, opportunity_coverage
SELECT *, revenue / nullif(lag(revenue, 12) OVER series, 0) - 1 AS revenue_yoy_pct,
       (gross_margin_pct - lag(gross_margin_pct, 12) OVER series) * 10000 AS gross_margin_yoy_bps,
       dense_rank() OVER (peers ORDER BY revenue DESC) AS revenue_rank,
       dense_rank() OVER (peers ORDER BY forecast_accuracy_pct DESC) AS accuracy_rank
FROM (
    SELECT period, region, len(sizes) AS customer_count, revenue, gross_profit,
           gross_profit / nullif(revenue, 0) AS gross_margin_pct,
           list_max(list_transform(sizes, lambda size: size / nullif(revenue, 0))) AS top_1_share,
           forecast_revenue,
           greatest(0, 1 - abs((revenue - forecast_revenue) / nullif(forecast_revenue, 0)))
               AS forecast_accuracy_pct,
           gross_amount, weighted_amount, weighted_amount / nullif(forecast_revenue, 0) AS coverage
    FROM (
        SELECT period, region, list(revenue) AS sizes, sum(revenue) AS revenue,
               sum(gross_profit) AS gross_profit
        FROM customer_profitability_monthly
        GROUP BY ALL
    )
    JOIN region_revenue USING (period, region)
    JOIN opportunity_coverage USING (period, region)
)
WINDOW series AS (PARTITION BY region ORDER BY period), peers AS (PARTITION BY period)
