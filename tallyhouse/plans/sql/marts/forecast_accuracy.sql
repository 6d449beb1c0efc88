-- uses: ledger_lines, region_revenue, corporate_expenses
SELECT *, avg(error_pct) OVER (series ROWS 2 PRECEDING) AS mape_3m,
       avg(error_pct) OVER (series ROWS 5 PRECEDING) AS mape_6m,
       avg(accuracy_pct) OVER (series ROWS 2 PRECEDING) AS accuracy_3m,
       avg(accuracy_pct) OVER (series ROWS 5 PRECEDING) AS accuracy_6m
FROM (
    SELECT *, actual_amount - forecast_amount AS forecast_error,
           forecast_error / nullif(abs(forecast_amount), 0) AS bias_pct, abs(bias_pct) AS error_pct,
           if(error_pct < 1, 1 - error_pct, 0) AS accuracy_pct
    FROM (
        SELECT period, 'Company', 'Company Total', sum(sales), sum(forecast_sales)
        FROM ledger_lines GROUP BY period
        UNION ALL
        SELECT period, 'Region', region, actual_revenue, forecast_revenue FROM region_revenue
        UNION ALL
        SELECT period, 'Department / Account', department || ' / ' || account, actual_amount,
               forecast_amount
        FROM corporate_expenses
    ) entities(period, entity_type, entity_name, actual_amount, forecast_amount)
)
WINDOW series AS (PARTITION BY entity_type, entity_name ORDER BY period)
