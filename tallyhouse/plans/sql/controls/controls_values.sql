-- uses: loadable_plan, loadable_opportunities, loadable_kpis, reconciliation
SELECT * FROM (VALUES
    ('plan_versions_valid',
     (SELECT count(*) FROM loadable_plan WHERE scenario_version NOT IN ('Budget', 'Forecast'))),
    ('pipeline_probability_valid',
     (SELECT count(*) FROM loadable_opportunities
      WHERE probability NOT BETWEEN 0 AND 1 OR pipeline_amount < 0)),
    ('operational_kpis_nonnegative',
     (SELECT count(*) FROM loadable_kpis
      WHERE list_min([active_users, support_tickets, implementation_hours, usage_metric, headcount]) < 0)),
    ('actual_source_fact_reconciliation',
     (SELECT abs(repeated_total + rejected_total) > 0.01 FROM reconciliation
      WHERE measure = 'Actuals')::BIGINT),
    ('actual_fact_mart_reconciliation',
     (SELECT abs(mart_total - fact_total) > 0.01 FROM reconciliation WHERE measure = 'Actuals')::BIGINT),
    ('plan_reconciliation',
     (SELECT count(*) FROM reconciliation
      WHERE measure <> 'Actuals'
        AND greatest(abs(repeated_total + rejected_total), abs(mart_total - fact_total)) > 0.01))
) results(check_name, failure_count)
