-- uses: finance_monthly, dim_account
SELECT f.*, statement_line FROM finance_monthly f JOIN dim_account USING (account)
