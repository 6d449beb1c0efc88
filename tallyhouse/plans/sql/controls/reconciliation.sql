-- uses: loadable_postings, loadable_plan, finance_monthly
SELECT measure, delivered AS source_total, delivered - different AS repeated_total,
       different - loaded AS rejected_total, loaded AS fact_total, mart AS mart_total,
       greatest(delivered, loaded, mart) - least(delivered, loaded, mart) <= 0.01 AS reconciled
FROM (
    SELECT 'Actuals' AS measure,
           (SELECT coalesce(sum(amount), 0) FROM erp_transactions) AS delivered,
           (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM erp_transactions)) AS different,
           (SELECT coalesce(sum(amount), 0) FROM (SELECT DISTINCT * FROM loadable_postings)) AS loaded,
           (SELECT coalesce(sum(actual_amount), 0) FROM finance_monthly) AS mart
    UNION ALL
    SELECT name,
           (SELECT coalesce(sum(forecast_amount), 0) FROM epm_plan WHERE scenario_version = name),
           (SELECT coalesce(sum(forecast_amount), 0)
            FROM (SELECT DISTINCT * FROM epm_plan) WHERE scenario_version = name),
           (SELECT coalesce(sum(forecast_amount), 0)
            FROM (SELECT DISTINCT * FROM loadable_plan) WHERE scenario_version = name),
           (SELECT coalesce(if(name = 'Budget', sum(budget_amount), sum(forecast_amount)), 0)
            FROM finance_monthly)
    FROM (VALUES ('Budget'), ('Forecast')) plans(name)
)
