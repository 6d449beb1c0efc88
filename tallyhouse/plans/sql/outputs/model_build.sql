-- uses: mart_sizes, months, dim_account, finance_monthly
-- uses: fact_actuals, fact_plan, fact_opportunities, fact_operational_kpis
SELECT name AS table_name, row_count FROM mart_sizes
UNION ALL SELECT 'dim_date', count(*) FROM months
UNION ALL SELECT 'dim_customer', count(*) FROM crm_customers
UNION ALL SELECT 'dim_product', count(*) FROM product_catalog
UNION ALL SELECT 'dim_department', count(*) FROM departments
UNION ALL SELECT 'dim_account', count(*) FROM dim_account
UNION ALL SELECT 'fact_actuals', count(*) FROM fact_actuals
UNION ALL SELECT 'fact_plan', count(*) FROM fact_plan
UNION ALL SELECT 'fact_opportunities', count(*) FROM fact_opportunities
UNION ALL SELECT 'fact_operational_kpis', count(*) FROM fact_operational_kpis
UNION ALL SELECT 'finance_monthly', count(*) FROM finance_monthly
