-- uses: ledger_lines, months
WITH RECURSIVE billed AS (
    SELECT customer_id, month_start, sum(sales)::DOUBLE AS amount
    FROM ledger_lines JOIN months USING (period)
    WHERE posted AND category = 'Revenue' AND customer_id IS NOT NULL
    GROUP BY ALL
), smoothed AS (
    SELECT customer_id, min(month_start) AS first_month, 1 AS month_count,
           arg_min(amount, month_start) AS level, 0::DOUBLE AS trend
    FROM billed
    GROUP BY customer_id
    UNION ALL
    SELECT s.customer_id, first_month, month_count + 1,
           0.4 * coalesce(amount, 0) + 0.6 * (level + trend) AS new_level,
           0.1 * (new_level - level) + 0.9 * trend
    FROM smoothed s
    LEFT JOIN billed b
      ON b.customer_id = s.customer_id AND month_start = first_month + to_months(month_count)
    WHERE first_month + to_months(month_count) <= DATE '2025-12-01'
)
SELECT customer_id, strftime(first_month, '%Y-%m') AS first_period, month_count, level AS final_level,
       list_sum([greatest(0, level + ahead * trend) FOR ahead IN [1, 2, 3]]) AS next_quarter_revenue
FROM smoothed
QUALIFY month_count = max(month_count) OVER (PARTITION BY customer_id)
