-- Repeats included.
-- uses: months
SELECT * FROM epm_plan
WHERE period IN (SELECT period FROM months)
  AND department IN (SELECT department FROM departments)
  AND account IN (SELECT account FROM erp_transactions)
