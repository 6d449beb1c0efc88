-- uses: monthly_pnl, ledger_lines, customer_concentration, coverage_trend
SELECT period, revenue, revenue / nullif(lag(revenue, 12) OVER series, 0) - 1 AS revenue_yoy_pct,
       cogs, gross_profit, gross_margin_pct,
       (gross_margin_pct - lag(gross_margin_pct, 12) OVER series) * 10000 AS gross_margin_yoy_bps,
       operating_expense, operating_contribution,
       operating_contribution / nullif(revenue, 0) AS contribution_margin_pct,
       operating_contribution - budget AS budget_variance,
       budget_variance / nullif(abs(budget), 0) AS budget_variance_pct,
       operating_contribution - forecast AS forecast_variance,
       forecast_variance / nullif(abs(forecast), 0) AS forecast_variance_pct,
       customer_count, top_10_share,
       if(expected = 0, NULL, greatest(0, 1 - abs((revenue - expected) / nullif(expected, 0))))
           AS forecast_accuracy_pct,
       gross_amount, weighted_amount, weighted_amount / nullif(expected, 0) AS coverage
FROM monthly_pnl
JOIN (
    SELECT period, sum(budget) AS budget, sum(forecast) AS forecast, sum(forecast_sales) AS expected
    FROM ledger_lines
    GROUP BY period
) USING (period)
JOIN customer_concentration USING (period)
JOIN coverage_trend USING (period)
WINDOW series AS (ORDER BY period)
