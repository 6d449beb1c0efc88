-- uses: deals, region_revenue
SELECT period, region, stage, gross_amount, weighted_amount,
       sum(gross_amount) OVER stages AS regional_gross,
       sum(weighted_amount) OVER stages AS regional_weighted,
       gross_amount / nullif(regional_gross, 0) AS stage_mix_pct,
       forecast_revenue AS revenue_requirement,
       regional_weighted / nullif(forecast_revenue, 0) AS coverage,
       gross_amount / nullif(lag(gross_amount) OVER series, 0) - 1 AS gross_growth_pct,
       weighted_amount / nullif(lag(weighted_amount) OVER series, 0) - 1 AS weighted_growth_pct
FROM (
    SELECT period, region, stage, sum(gross) AS gross_amount, sum(weighted) AS weighted_amount
    FROM deals
    GROUP BY ALL
)
JOIN region_revenue USING (period, region)
WINDOW stages AS (PARTITION BY period, region), series AS (PARTITION BY region, stage ORDER BY period)
