SELECT row_number() OVER (ORDER BY display_order, account) AS account_key, *
FROM (
    SELECT *,
           CASE account_category WHEN 'Revenue' THEN 'Revenue' WHEN 'COGS' THEN 'Cost of Revenue'
                ELSE 'Operating Expense' END AS statement_line,
           coalesce(list_position(['Revenue', 'COGS'], account_category), 3) AS display_order
    FROM (
        SELECT account, min(account_category) AS account_category,
               count(DISTINCT account_category) AS category_count
        FROM erp_transactions
        GROUP BY account
    )
)
