-- uses: loadable_opportunities, dim_customer
SELECT opportunity_id, replace(created_period, '-', '')::INTEGER AS created_date_key,
       replace(period, '-', '')::INTEGER AS expected_close_date_key, customer_key, product_key,
       stage, pipeline_amount, probability, o.region
FROM (SELECT DISTINCT * FROM loadable_opportunities) o
JOIN dim_customer USING (customer_id)
JOIN product_catalog USING (product_id)
