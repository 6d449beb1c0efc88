-- uses: region_revenue
SELECT * EXCLUDE (error_pct), actual_revenue - forecast_revenue AS forecast_variance, error_pct,
       actual_revenue / nullif(sum(actual_revenue) OVER (PARTITION BY period), 0) AS revenue_share,
       sum(actual_revenue) OVER (PARTITION BY region ORDER BY period ROWS 2 PRECEDING)
           AS rolling_3m_revenue
FROM region_revenue
