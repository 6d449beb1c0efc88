-- uses: ledger_lines
SELECT year, segment, sum(actual) AS actual_amount, sum(budget) AS budget_amount,
       sum(forecast) AS forecast_amount, actual_amount - budget_amount AS budget_variance,
       actual_amount - forecast_amount AS forecast_variance,
       budget_variance / nullif(abs(budget_amount), 0) AS budget_variance_pct,
       forecast_variance / nullif(abs(forecast_amount), 0) AS forecast_variance_pct,
       sum(sales) AS revenue,
       sum(sum(sales)) OVER (
           PARTITION BY segment ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
       ) AS revenue_ly,
       revenue / nullif(revenue_ly, 0) - 1 AS revenue_yoy_pct,
       coalesce(list_sum((list(sales ORDER BY sales DESC) FILTER (paying))[:10]), 0)
           / nullif(revenue, 0) AS top_10_share
FROM (
    SELECT year, segment, customer_id, sum(actual) AS actual, sum(budget) AS budget,
           sum(forecast) AS forecast, sum(sales) AS sales,
           bool_or(posted AND category = 'Revenue' AND customer_id IS NOT NULL) AS paying
    FROM ledger_lines
    GROUP BY year, segment, customer_id
)
GROUP BY year, segment
