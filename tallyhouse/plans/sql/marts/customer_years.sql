-- uses: customer_profitability_monthly
SELECT year, customer_id, customer_name, segment, region, sum(revenue) AS revenue, sum(cogs) AS cogs,
       sum(gross_profit) AS gross_profit,
       sum(gross_profit) / nullif(sum(revenue), 0) AS gross_margin_pct,
       sum(active_users)::BIGINT AS active_users, sum(support_tickets)::BIGINT AS support_tickets,
       sum(implementation_hours)::BIGINT AS implementation_hours
FROM customer_profitability_monthly
GROUP BY ALL
