-- Repeats included. The period is the closing month.
-- uses: months
SELECT *, strftime(created_date, '%Y-%m') AS created_period,
       strftime(expected_close_date, '%Y-%m') AS period
FROM crm_opportunities
WHERE customer_id IN (SELECT customer_id FROM crm_customers)
  AND product_id IN (SELECT product_id FROM product_catalog)
  AND strftime(created_date, '%Y-%m') IN (SELECT period FROM months)
  AND strftime(expected_close_date, '%Y-%m') IN (SELECT period FROM months)
