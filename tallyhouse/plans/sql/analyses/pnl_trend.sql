-- uses: monthly_pnl
SELECT * EXCLUDE (year), avg(revenue) OVER (series ROWS 2 PRECEDING) AS revenue_3m_average,
       lag(revenue, 12) OVER series AS prior_year_revenue,
       lag(gross_margin_pct, 12) OVER series AS prior_year_gross_margin_pct,
       revenue - prior_year_revenue AS revenue_yoy_change,
       revenue / nullif(prior_year_revenue, 0) - 1 AS revenue_yoy_pct,
       gross_margin_pct - prior_year_gross_margin_pct AS gross_margin_yoy_change
FROM monthly_pnl
WINDOW series AS (ORDER BY period)
QUALIFY year >= 2024
