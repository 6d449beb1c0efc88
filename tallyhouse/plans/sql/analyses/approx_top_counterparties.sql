-- uses: months
SELECT year, side, counterparty, sum(abs(amount)) / sum(sum(abs(amount))) OVER whole AS estimated_share,
       sum(sum(abs(amount))) OVER whole AS side_total
FROM (
    SELECT DISTINCT *, 'customer' AS side, customer_id AS counterparty
    FROM erp_transactions WHERE account_category = 'Revenue' AND amount > 0
    UNION ALL
    SELECT DISTINCT *, 'vendor', vendor
    FROM erp_transactions WHERE account_category = 'OpEx' AND amount < 0
)
JOIN months USING (period)
WHERE counterparty IS NOT NULL
GROUP BY year, side, counterparty
WINDOW whole AS (PARTITION BY year, side)
QUALIFY 100 * sum(abs(amount)) >= side_total
