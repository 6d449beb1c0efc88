-- uses: loadable_postings, months, dim_account, dim_customer
SELECT transaction_id, date_key, account_key, department_key, customer_key, product_key,
       transaction_date, vendor, amount
FROM (SELECT DISTINCT * FROM loadable_postings)
JOIN months USING (period)
JOIN dim_account USING (account)
JOIN departments USING (department)
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN product_catalog USING (product_id)
