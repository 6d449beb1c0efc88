-- uses: customer_profitability_monthly
SELECT *, top_10_share - lag(top_10_share, 12) OVER series AS top_10_yoy_change,
       hhi - lag(hhi, 12) OVER series AS hhi_yoy_change
FROM (
    SELECT period, sizes[1] / whole AS top_1_share, list_sum(sizes[:5]) / whole AS top_5_share,
           list_sum(sizes[:10]) / whole AS top_10_share,
           list_sum(list_transform(sizes, lambda size: (size / whole) ** 2)) * 10000 AS hhi,
           len(sizes) AS customer_count
    FROM (
        SELECT period, list(revenue ORDER BY revenue DESC) AS sizes, nullif(sum(revenue), 0) AS whole
        FROM customer_profitability_monthly
        GROUP BY period
    )
)
WINDOW series AS (ORDER BY period)
