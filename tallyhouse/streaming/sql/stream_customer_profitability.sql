-- uses: loadable_postings, loadable_kpis
SELECT period, customer_id, region,
       coalesce(sum(amount) FILTER (account_category = 'Revenue'), 0) AS revenue,
       coalesce(sum(amount) FILTER (account_category IN ('Revenue', 'COGS')), 0) AS gross_profit,
       gross_profit / nullif(revenue, 0) AS gross_margin_pct,
       sum(support_tickets)::BIGINT AS support_tickets
FROM (
    SELECT DISTINCT * FROM loadable_postings
    UNION ALL BY NAME
    SELECT DISTINCT * FROM loadable_kpis WHERE record_type = 'Customer'
)
JOIN crm_customers USING (customer_id)
GROUP BY period, customer_id, region
