-- uses: loadable_plan, months, dim_account, dim_customer
SELECT row_number() OVER (
           ORDER BY scenario_version, period, account, department, customer_id NULLS FIRST,
                    product_id NULLS FIRST, forecast_amount NULLS FIRST
       ) AS plan_key,
       date_key, account_key, department_key, customer_key, product_key, scenario_version,
       forecast_amount AS plan_amount
FROM (SELECT DISTINCT * FROM loadable_plan)
JOIN months USING (period)
JOIN dim_account USING (account)
JOIN departments USING (department)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN product_catalog USING (product_id)
