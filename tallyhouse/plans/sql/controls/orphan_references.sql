-- uses: months
SELECT table_name, column_name, orphan_value, count(*) AS row_count, coalesce(sum(money), 0) AS amount
FROM (
    SELECT table_name, money,
           unnest(['period', 'account', 'department', 'customer_id', 'product_id']) AS column_name,
           unnest([period, account, department, customer_id, product_id]) AS orphan_value
    FROM (
        SELECT DISTINCT *, 'erp_transactions' AS table_name, amount AS money FROM erp_transactions
        UNION ALL BY NAME
        SELECT DISTINCT *, 'epm_plan' AS table_name, forecast_amount AS money FROM epm_plan
        UNION ALL BY NAME
        SELECT DISTINCT *, 'crm_opportunities' AS table_name, pipeline_amount AS money
        FROM crm_opportunities
        UNION ALL BY NAME
        SELECT DISTINCT *, 'operational_kpis' AS table_name FROM operational_kpis
    )
)
ANTI JOIN (
    SELECT 'period', period FROM months
    UNION SELECT 'account', account FROM erp_transactions
    UNION SELECT 'department', department FROM departments
    UNION SELECT 'customer_id', customer_id FROM crm_customers
    UNION SELECT 'product_id', product_id FROM product_catalog
) known(column_name, orphan_value) USING (column_name, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL
