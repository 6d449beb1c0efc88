-- uses: finance_monthly, dim_account
SELECT period, department, account, * EXCLUDE (period, department, account, customer_id, product_id)
FROM finance_monthly
WHERE coalesce(customer_id, product_id) IS NULL
  AND account IN (SELECT account FROM dim_account WHERE account_category = 'OpEx')
