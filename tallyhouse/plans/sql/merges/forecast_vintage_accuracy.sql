-- uses: months
SELECT period, lead_days, count(*) AS cell_count, sum(forecast) AS forecast_amount,
       sum(coalesce(actual, 0)) AS actual_amount,
       sum(abs(coalesce(actual, 0) - forecast)) / nullif(sum(abs(forecast)), 0) AS error_pct,
       sum(coalesce(actual, 0) - forecast) / nullif(sum(abs(forecast)), 0) AS bias_pct
FROM (
    SELECT period, lead_days, withdrawn, coalesce(forecast_amount, 0) AS forecast,
           [period, account, department, customer_id, product_id] AS cell
    FROM (SELECT *, unnest([30, 90, 150]) AS lead_days FROM plan_revisions JOIN months USING (period))
    WHERE scenario_version = 'Forecast' AND submitted_at <= (month_start - lead_days)::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY cell, lead_days ORDER BY submitted_at DESC, revision_id DESC) = 1
) f
LEFT JOIN (
    SELECT [period, account, department, customer_id, product_id] AS cell, sum(amount) AS actual
    FROM (SELECT DISTINCT * FROM erp_transactions)
    GROUP BY cell
) a ON a.cell IS NOT DISTINCT FROM f.cell
WHERE NOT withdrawn
GROUP BY period, lead_days
