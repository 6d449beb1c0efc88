-- Repeats included.
-- uses: months
SELECT * FROM erp_transactions
WHERE period IN (SELECT period FROM months) AND department IN (SELECT department FROM departments)
