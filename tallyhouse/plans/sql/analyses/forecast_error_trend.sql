-- uses: region_revenue
SELECT * EXCLUDE (budget_revenue), avg(error_pct) OVER (series ROWS 2 PRECEDING) AS rolling_3m_error_pct,
       error_pct - lag(error_pct, 3) OVER series AS error_change_3m
FROM region_revenue
WINDOW series AS (PARTITION BY region ORDER BY period)
