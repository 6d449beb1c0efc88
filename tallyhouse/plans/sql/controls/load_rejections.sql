-- uses: months
SELECT table_name, 'unknown_' || fault AS reason, sum(copies)::BIGINT AS row_count,
       count(*) AS distinct_rows,
       sum(coalesce(amount, forecast_amount, pipeline_amount, 0)) AS amount
FROM (
    SELECT *, CASE
        WHEN table_name = 'crm_opportunities' THEN CASE
            WHEN (strftime(created_date, '%Y-%m') IN (SELECT period FROM months)) IS NOT TRUE
            THEN 'created_date'
            WHEN (strftime(expected_close_date, '%Y-%m') IN (SELECT period FROM months)) IS NOT TRUE
            THEN 'expected_close_date'
            WHEN (product_id IN (SELECT product_id FROM product_catalog)) IS NOT TRUE
            THEN 'product_id'
            WHEN (customer_id IN (SELECT customer_id FROM crm_customers)) IS NOT TRUE
            THEN 'customer_id' END
        WHEN period NOT IN (SELECT period FROM months) THEN 'period'
        WHEN table_name = 'operational_kpis' THEN NULL
        WHEN (department IN (SELECT department FROM departments)) IS NOT TRUE THEN 'department'
        WHEN account NOT IN (SELECT account FROM erp_transactions) THEN 'account' END AS fault
    FROM (
        SELECT *, 'erp_transactions' AS table_name, count(*) AS copies
        FROM erp_transactions GROUP BY ALL
        UNION ALL BY NAME
        SELECT *, 'epm_plan' AS table_name, count(*) AS copies FROM epm_plan GROUP BY ALL
        UNION ALL BY NAME
        SELECT *, 'crm_opportunities' AS table_name, count(*) AS copies
        FROM crm_opportunities GROUP BY ALL
        UNION ALL BY NAME
        SELECT *, 'operational_kpis' AS table_name, count(*) AS copies
        FROM operational_kpis GROUP BY ALL
    )
)
WHERE fault IS NOT NULL
GROUP BY table_name, fault
