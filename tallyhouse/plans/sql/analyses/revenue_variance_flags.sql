-- uses: ledger_lines
SELECT *, actual_revenue - planned_revenue AS variance_amount,
       variance_amount / nullif(abs(planned_revenue), 0) AS variance_pct,
       variance_amount <> 0 AND 20 * abs(variance_amount) >= abs(planned_revenue) AS material
FROM (
    SELECT period, 'Budget' AS scenario_version, sum(sales) AS actual_revenue,
           sum(budget_sales) AS planned_revenue
    FROM ledger_lines GROUP BY period
    UNION ALL
    SELECT period, 'Forecast', sum(sales), sum(forecast_sales) FROM ledger_lines GROUP BY period
)
