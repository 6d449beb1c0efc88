SELECT period, department, account, planned_spend, transaction_id, spend_at_breach, final_spend
FROM (
    SELECT *, -sum(coalesce(amount, 0)) OVER (line ORDER BY recorded_at, transaction_id) AS spend_at_breach,
           -sum(coalesce(amount, 0)) OVER line AS final_spend
    FROM (SELECT DISTINCT * FROM erp_transactions)
    WHERE account_category = 'OpEx' AND coalesce(customer_id, product_id) IS NULL
    WINDOW line AS (PARTITION BY period, department, account)
)
JOIN (
    SELECT period, department, account, -sum(forecast_amount) AS planned_spend
    FROM (SELECT DISTINCT * FROM epm_plan)
    WHERE scenario_version = 'Forecast' AND coalesce(customer_id, product_id) IS NULL
    GROUP BY ALL
) USING (period, department, account)
WHERE planned_spend > 0
  AND (spend_at_breach - planned_spend >= 10000 OR 20 * spend_at_breach >= 21 * planned_spend)
QUALIFY row_number() OVER (PARTITION BY period, department, account ORDER BY recorded_at, transaction_id) = 1
