-- uses: customer_profitability_monthly
SELECT period, customer_id, customer_name, revenue, gross_profit, gross_margin_pct,
       avg(gross_margin_pct) OVER (series ROWS 2 PRECEDING) AS gross_margin_3m_average,
       gross_margin_pct - lag(gross_margin_pct, 12) OVER series AS gross_margin_yoy_change
FROM customer_profitability_monthly
WINDOW series AS (PARTITION BY customer_id ORDER BY period)
