-- uses: ledger_lines, deals
WITH sums AS (
    SELECT period, region, sum(sales) AS revenue, sum(cost) AS cogs, sum(expense) AS operating_expense,
           revenue + cogs AS gross_profit, gross_profit + operating_expense AS operating_contribution,
           gross_profit / nullif(revenue, 0) AS gross_margin_pct,
           operating_contribution / nullif(revenue, 0) AS contribution_margin_pct,
           sum(forecast_sales) AS expected, sum(weighted) AS weighted
    FROM (
        SELECT period, region, sales, cost, expense, forecast_sales, 0 AS weighted FROM ledger_lines
        UNION ALL
        SELECT period, c.region, 0, 0, 0, 0, weighted FROM deals JOIN crm_customers c USING (customer_id)
    )
    GROUP BY period, region
)
SELECT now.* EXCLUDE (expected, weighted), was.revenue AS revenue_ly,
       was.gross_margin_pct AS gross_margin_ly,
       now.revenue / nullif(was.revenue, 0) - 1 AS revenue_yoy_pct,
       (now.gross_margin_pct - was.gross_margin_pct) * 10000 AS gross_margin_bps,
       now.expected AS revenue_forecast,
       if(now.expected = 0, NULL, greatest(0, 1 - abs(now.revenue / nullif(now.expected, 0) - 1)))
           AS forecast_accuracy_pct,
       now.weighted AS weighted_amount, now.weighted / nullif(now.expected, 0) AS coverage
FROM sums now
LEFT JOIN sums was
  ON was.region IS NOT DISTINCT FROM now.region
 AND was.period = (now.period[:4]::INTEGER - 1) || now.period[5:]
