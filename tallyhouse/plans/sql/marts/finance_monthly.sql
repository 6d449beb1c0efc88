-- uses: ledger_lines
SELECT period, account, department, customer_id, product_id, sum(actual) AS actual_amount,
       sum(budget) AS budget_amount, sum(forecast) AS forecast_amount,
       actual_amount - budget_amount AS budget_variance,
       actual_amount - forecast_amount AS forecast_variance,
       budget_variance / nullif(abs(budget_amount), 0) AS budget_variance_pct,
       forecast_variance / nullif(abs(forecast_amount), 0) AS forecast_variance_pct
FROM ledger_lines
GROUP BY period, account, department, customer_id, product_id
