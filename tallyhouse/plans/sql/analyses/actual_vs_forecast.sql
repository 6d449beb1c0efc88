-- uses: statement_cells
SELECT period, statement_line, sum(actual_amount) AS actual_amount, sum(forecast_amount) AS forecast_amount,
       sum(forecast_variance) AS variance_amount,
       variance_amount / nullif(sum(abs(forecast_amount)), 0) AS variance_pct
FROM statement_cells
GROUP BY period, statement_line
