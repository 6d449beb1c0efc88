-- uses: executive_kpis, monthly_pnl, customer_portfolio, regional_scorecard, customer_concentration
-- uses: forecast_accuracy, opportunity_stages, issue_opex, scenario_analysis
SELECT * FROM (VALUES
    ('executive_kpi_period_unique', (SELECT count(*) - count(DISTINCT period) FROM executive_kpis)),
    ('executive_kpi_revenue_reconciles',
     (SELECT count(*) FROM executive_kpis k
      WHERE abs(revenue - (SELECT sum(revenue) FROM monthly_pnl WHERE period = k.period)) > 0.01)),
    ('executive_kpi_gross_margin_valid',
     (SELECT count(*) FROM executive_kpis
      WHERE abs(gross_margin_pct * revenue - gross_profit) > 1e-6 * abs(revenue))),
    ('customer_profitability_grain_unique',
     (SELECT count(*) FILTER (copies > 1)
      FROM (SELECT count(*) AS copies FROM customer_portfolio GROUP BY year, customer_id))),
    ('customer_revenue_reconciles',
     (SELECT count(*) FROM (SELECT year, sum(revenue) AS revenue FROM customer_portfolio GROUP BY year) y
      WHERE abs(revenue - (SELECT sum(revenue) FROM executive_kpis WHERE period[:4]::INTEGER = y.year))
            > 0.01)),
    ('regional_revenue_reconciles',
     (SELECT count(*) FROM executive_kpis k
      WHERE abs(revenue - (SELECT sum(revenue) FROM regional_scorecard WHERE period = k.period)) > 0.01)),
    ('concentration_metrics_valid',
     (SELECT count(*) FROM customer_concentration
      WHERE greatest(-top_1_share, top_1_share - top_5_share, top_5_share - top_10_share,
                     top_10_share - 1, -hhi, hhi - 10000) > 1e-6)),
    ('forecast_accuracy_metrics_valid',
     (SELECT count(*) FROM forecast_accuracy
      WHERE greatest(-accuracy_pct, accuracy_pct - 1, -error_pct) > 1e-6)),
    ('pipeline_coverage_calculation_valid',
     (SELECT count(*) FROM opportunity_stages
      WHERE abs(coverage * revenue_requirement - regional_weighted) > 1e-6 * abs(revenue_requirement))),
    ('structural_opex_rule_surfaces_known_pattern',
     (NOT EXISTS (FROM issue_opex WHERE entity_name = 'Engineering / Software'))::BIGINT),
    ('scenario_calculations_valid',
     (SELECT count(*) FROM scenario_analysis
      WHERE greatest(abs(revenue * gross_margin_pct - gross_profit),
                     abs(gross_profit + operating_expense - operating_contribution)) > 0.01)),
    ('scenario_names_complete',
     (SELECT list_sort(list(DISTINCT scenario_name)) IS DISTINCT FROM ['Base', 'Downside', 'Upside']
      FROM scenario_analysis)::BIGINT)
) results(check_name, failure_count)
