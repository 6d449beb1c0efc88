-- uses: ledger_lines
SELECT *
FROM (
    SELECT period, year, customer_id, customer_name, segment, region, sum(sales) AS revenue,
           sum(cost) AS cogs, revenue + cogs AS gross_profit,
           gross_profit / nullif(revenue, 0) AS gross_margin_pct
    FROM ledger_lines
    WHERE posted AND customer_id IS NOT NULL
    GROUP BY period, year, customer_id, customer_name, segment, region
)
LEFT JOIN (
    SELECT period, customer_id, sum(support_tickets)::BIGINT AS support_tickets,
           sum(implementation_hours)::BIGINT AS implementation_hours,
           sum(active_users)::BIGINT AS active_users, sum(usage_metric) AS usage_metric
    FROM (SELECT DISTINCT * FROM operational_kpis WHERE record_type = 'Customer')
    GROUP BY ALL
) USING (period, customer_id)
