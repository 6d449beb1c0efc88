-- uses: months, loadable_postings, loadable_plan, loadable_kpis
SELECT * FROM (VALUES
    ('actual_required_dimensions',
     (SELECT count(*) FROM erp_transactions) - (SELECT count(amount) FROM loadable_postings)),
    ('plan_required_dimensions',
     (SELECT count(*) FROM epm_plan) - (SELECT count(forecast_amount) FROM loadable_plan)),
    ('actual_customer_fk',
     (SELECT count(customer_id) FROM erp_transactions ANTI JOIN crm_customers USING (customer_id))),
    ('actual_product_fk',
     (SELECT count(product_id) FROM erp_transactions ANTI JOIN product_catalog USING (product_id))),
    ('plan_customer_fk',
     (SELECT count(customer_id) FROM epm_plan ANTI JOIN crm_customers USING (customer_id))),
    ('plan_product_fk',
     (SELECT count(product_id) FROM epm_plan ANTI JOIN product_catalog USING (product_id))),
    ('pipeline_required_dimensions', (
        SELECT count(*) - count(customer_id || product_id) FILTER (
            strftime(created_date, '%Y-%m') IN (SELECT period FROM months)
            AND strftime(expected_close_date, '%Y-%m') IN (SELECT period FROM months))
        FROM crm_opportunities)),
    ('pipeline_customer_fk',
     (SELECT count(*) FROM crm_opportunities ANTI JOIN crm_customers USING (customer_id))),
    ('pipeline_product_fk',
     (SELECT count(*) FROM crm_opportunities ANTI JOIN product_catalog USING (product_id))),
    ('operational_required_dimensions', (SELECT count(*) FROM operational_kpis) - (
        SELECT count(*) FROM loadable_kpis
        WHERE CASE record_type
              WHEN 'Customer' THEN customer_id IN (SELECT customer_id FROM crm_customers)
              WHEN 'Department' THEN department IN (SELECT department FROM departments)
              ELSE true END))
) results(check_name, failure_count)
