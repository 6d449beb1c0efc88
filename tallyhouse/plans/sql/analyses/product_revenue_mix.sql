-- uses: ledger_lines
SELECT year, product_name, revenue_stream, sum(sales) AS revenue,
       revenue / nullif(sum(sum(sales)) OVER (PARTITION BY year), 0) AS revenue_mix_pct,
       revenue - lag(sum(sales)) OVER (PARTITION BY product_name, revenue_stream ORDER BY year)
           AS revenue_yoy_change
FROM ledger_lines
WHERE posted AND category = 'Revenue' AND product_id IS NOT NULL
GROUP BY year, product_name, revenue_stream
