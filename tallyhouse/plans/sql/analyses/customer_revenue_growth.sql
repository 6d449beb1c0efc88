-- uses: customer_years
SELECT year, customer_id, customer_name, segment, region, revenue,
       lag(revenue) OVER (PARTITION BY customer_id ORDER BY year) AS prior_year_revenue,
       revenue - prior_year_revenue AS revenue_growth,
       revenue / nullif(prior_year_revenue, 0) - 1 AS revenue_growth_pct
FROM customer_years
