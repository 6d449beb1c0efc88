-- Every loaded posting and plan line, described. Unlisted customers and products are null.
-- uses: loadable_postings, loadable_plan, dim_account
SELECT period, period[1:4]::INTEGER AS year, account, account_category AS category, statement_line,
       department, c.customer_id, customer_name, segment, region,
       p.product_id, product_name, revenue_stream, posted, actual, budget, forecast,
       if(account_category = 'Revenue', actual, 0) AS sales,
       if(account_category = 'COGS', actual, 0) AS cost,
       if(account_category = 'OpEx', actual, 0) AS expense,
       if(account_category = 'Revenue', budget, 0) AS budget_sales,
       if(account_category = 'Revenue', forecast, 0) AS forecast_sales
FROM (
    SELECT period, account, department, customer_id, product_id, true AS posted,
           coalesce(amount, 0) AS actual, 0 AS budget, 0 AS forecast
    FROM (SELECT DISTINCT * FROM loadable_postings)
    UNION ALL
    SELECT period, account, department, customer_id, product_id, false, 0,
           if(scenario_version = 'Budget', coalesce(forecast_amount, 0), 0),
           if(scenario_version = 'Forecast', coalesce(forecast_amount, 0), 0)
    FROM (SELECT DISTINCT * FROM loadable_plan)
) l
JOIN dim_account USING (account)
LEFT JOIN crm_customers c ON c.customer_id = l.customer_id
LEFT JOIN product_catalog p ON p.product_id = l.product_id
