-- uses: opex_management
SELECT period, department, account, actual_amount, budget_amount, forecast_amount, forecast_variance,
       forecast_variance_pct, rolling_3m_variance,
       dense_rank() OVER (PARTITION BY period ORDER BY forecast_variance) AS unfavorable_rank
FROM opex_management
