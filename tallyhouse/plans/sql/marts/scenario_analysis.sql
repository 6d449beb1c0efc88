-- uses: ledger_lines
SELECT * EXCLUDE (growth, margin_change, expense_growth),
       baseline_revenue::DOUBLE * (1 + growth) AS revenue,
       baseline_margin_pct + margin_change AS gross_margin_pct,
       baseline_operating_expense::DOUBLE * (1 + expense_growth) AS operating_expense,
       revenue * gross_margin_pct AS gross_profit,
       gross_profit + operating_expense AS operating_contribution
FROM (
    SELECT unnest(['Base', 'Upside', 'Downside']) AS scenario_name, unnest([1, 2, 3]) AS display_order,
           unnest([0.05, 0.10, -0.02]) AS growth, unnest([0, 0.015, -0.02]) AS margin_change,
           unnest([0.04, 0.03, 0.06]) AS expense_growth, *
    FROM (
        SELECT year AS baseline_year, sum(sales) AS baseline_revenue,
               sum(sales + cost) / nullif(sum(sales), 0) AS baseline_margin_pct,
               sum(expense) AS baseline_operating_expense
        FROM ledger_lines
        GROUP BY year ORDER BY year DESC LIMIT 1
    )
)
