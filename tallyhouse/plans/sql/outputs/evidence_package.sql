-- uses: executive_kpis, scenario_analysis, evidence_focus, selected_issues, citable_issues
-- uses: model_validate, reconciliation
SELECT evidence_id, (SELECT max(period) FROM executive_kpis) AS period, value, unit, entity_id,
       (SELECT max(failure_count) = 0 FROM model_validate)
           AND (SELECT bool_and(reconciled) FROM reconciliation) AS trusted
FROM (
    FROM evidence_focus
    UNION ALL
    SELECT unnest(['REVENUE', 'OPERATING_CONTRIBUTION', 'WEIGHTED_PIPELINE', 'REV_GROWTH_YOY',
                   'GROSS_MARGIN', 'FORECAST_ACCURACY', 'TOP10_CUSTOMER_CONCENTRATION',
                   'GROSS_MARGIN_YOY_BPS', 'PIPELINE_COVERAGE']),
           unnest([revenue::DOUBLE, operating_contribution, weighted_amount, revenue_yoy_pct,
                   gross_margin_pct, forecast_accuracy_pct, top_10_share, gross_margin_yoy_bps, coverage]),
           unnest(repeat(['currency'], 3) || repeat(['percentage'], 4) || ['basis_points', 'ratio']),
           'COMPANY_COMPANY_TOTAL'
    FROM (FROM executive_kpis ORDER BY period DESC LIMIT 1)
    UNION ALL
    SELECT 'SCENARIO_' || upper(scenario_name) || unnest(['_REVENUE', '_CONTRIBUTION', '_MARGIN']),
           unnest([revenue, operating_contribution, gross_margin_pct]),
           unnest(['currency', 'currency', 'percentage']), 'COMPANY_COMPANY_TOTAL'
    FROM scenario_analysis
    UNION ALL
    SELECT evidence_id, value, unit, entity_id
    FROM citable_issues
    WHERE unit_id IS NULL AND issue_id IN (SELECT issue_id FROM selected_issues WHERE unit_id IS NULL)
)
WHERE EXISTS (FROM executive_kpis)
