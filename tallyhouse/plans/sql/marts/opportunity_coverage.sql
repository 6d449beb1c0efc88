-- uses: deals, region_revenue
SELECT period, region, sum(gross) AS gross_amount, sum(weighted) AS weighted_amount, actual_revenue,
       weighted_amount / nullif(actual_revenue, 0) AS coverage
FROM deals JOIN region_revenue USING (period, region)
GROUP BY period, region, actual_revenue
