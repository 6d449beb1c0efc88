-- uses: opportunity_coverage
SELECT *, avg(coverage) OVER (series ROWS 2 PRECEDING) AS rolling_3m_coverage,
       coverage - lag(coverage, 3) OVER series AS coverage_change_3m
FROM (
    SELECT period, sum(gross_amount) AS gross_amount, sum(weighted_amount) AS weighted_amount,
           sum(actual_revenue) AS actual_revenue,
           sum(weighted_amount) / nullif(sum(actual_revenue), 0) AS coverage
    FROM opportunity_coverage
    GROUP BY period
)
WINDOW series AS (ORDER BY period)
