-- Revenue of listed customers per month and region, with the forecast error taken cell by cell.
-- uses: ledger_lines
SELECT period, region, sum(billed) AS actual_revenue, sum(budgeted) AS budget_revenue,
       sum(expected) AS forecast_revenue,
       sum(abs(billed - expected)) / nullif(sum(abs(expected)), 0) AS error_pct
FROM (
    SELECT period, region, account, department, customer_id, product_id, sum(sales) AS billed,
           sum(budget_sales) AS budgeted, sum(forecast_sales) AS expected
    FROM ledger_lines
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY period, region
