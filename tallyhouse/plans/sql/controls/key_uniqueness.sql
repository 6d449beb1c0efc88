SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(versions), 0)::BIGINT AS distinct_rows, count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (versions > 1) AS conflicting_keys,
       coalesce(max(copies), 0) AS max_rows_per_key
FROM (
    SELECT unnest(['erp_transactions', 'epm_plan', 'crm_customers', 'crm_opportunities',
                   'operational_kpis', 'product_catalog', 'departments']) AS table_name
)
LEFT JOIN (
    SELECT 'erp_transactions', count(*), count(DISTINCT t) FROM erp_transactions t GROUP BY transaction_id
    UNION ALL
    SELECT 'epm_plan', count(*), count(DISTINCT t) FROM epm_plan t
    GROUP BY period, account, department, customer_id, product_id, scenario_version
    UNION ALL
    SELECT 'crm_customers', count(*), count(DISTINCT t) FROM crm_customers t GROUP BY customer_id
    UNION ALL
    SELECT 'crm_opportunities', count(*), count(DISTINCT t) FROM crm_opportunities t GROUP BY opportunity_id
    UNION ALL
    SELECT 'operational_kpis', count(*), count(DISTINCT t) FROM operational_kpis t
    GROUP BY period, record_type, customer_id, department
    UNION ALL
    SELECT 'product_catalog', count(*), count(DISTINCT t) FROM product_catalog t GROUP BY product_id
    UNION ALL
    SELECT 'departments', count(*), count(DISTINCT t) FROM departments t GROUP BY department
) per_key(table_name, copies, versions) USING (table_name)
GROUP BY table_name
