-- uses: ledger_lines
SELECT period, year, sum(sales) AS revenue, sum(cost) AS cogs, revenue + cogs AS gross_profit,
       gross_profit / nullif(revenue, 0) AS gross_margin_pct, sum(expense) AS operating_expense,
       sum(actual) AS operating_contribution
FROM ledger_lines
GROUP BY period, year
