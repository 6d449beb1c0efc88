-- uses: loadable_kpis, months, dim_customer
SELECT row_number() OVER (
           ORDER BY period, record_type, customer_id NULLS FIRST, department NULLS FIRST,
                    active_users NULLS FIRST, support_tickets NULLS FIRST,
                    implementation_hours NULLS FIRST, usage_metric NULLS FIRST, headcount NULLS FIRST
       ) AS kpi_key,
       date_key, record_type, customer_key, department_key, active_users, support_tickets,
       implementation_hours, usage_metric, headcount
FROM (SELECT DISTINCT * FROM loadable_kpis)
JOIN months USING (period)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN departments USING (department)
