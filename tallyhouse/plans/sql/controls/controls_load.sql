-- uses: loadable_postings, loadable_plan, loadable_opportunities, loadable_kpis
SELECT * FROM (VALUES
    ('actual_source_fact_row_count',
     (SELECT count(*) FROM (FROM erp_transactions EXCEPT ALL FROM loadable_postings))),
    ('plan_source_fact_row_count', (SELECT count(*) FROM (FROM epm_plan EXCEPT ALL FROM loadable_plan))),
    ('pipeline_source_fact_row_count',
     (SELECT count(*) FROM crm_opportunities ANTI JOIN loadable_opportunities USING (opportunity_id))),
    ('operational_source_fact_row_count',
     (SELECT count(*) FROM (FROM operational_kpis EXCEPT ALL FROM loadable_kpis))),
    ('actual_transaction_pk_unique',
     (SELECT count(*) - count(DISTINCT transaction_id) FROM loadable_postings)),
    ('pipeline_opportunity_pk_unique',
     (SELECT count(*) - count(DISTINCT opportunity_id) FROM loadable_opportunities)),
    ('customer_dimension_pk_unique', (SELECT count(*) - count(DISTINCT customer_id) FROM crm_customers)),
    ('plan_natural_grain_unique', (
        SELECT count(*) FILTER (copies > 1) FROM (
            SELECT count(*) AS copies
            FROM loadable_plan
            LEFT JOIN crm_customers c USING (customer_id) LEFT JOIN product_catalog p USING (product_id)
            GROUP BY period, account, department, c.customer_id, p.product_id, scenario_version))),
    ('operational_kpi_natural_grain_unique', (
        SELECT count(*) FILTER (copies > 1) FROM (
            SELECT count(*) AS copies
            FROM loadable_kpis
            LEFT JOIN crm_customers c USING (customer_id) LEFT JOIN departments d USING (department)
            GROUP BY period, record_type, c.customer_id, d.department)))
) results(check_name, failure_count)
