-- uses: executive_kpis, margin_bridge, customer_portfolio, regional_scorecard, opex_management
-- uses: scenario_analysis, issue_register
SELECT section, subject, unnest(string_split(figures, ' ')) AS figure, unnest(numbers) AS value
FROM (
    (SELECT 'executive_kpis', 'Company Total',
            'revenue revenue_yoy_pct gross_margin_pct gross_margin_yoy_bps operating_expense '
            || 'operating_contribution contribution_margin_pct forecast_accuracy_pct gross_amount '
            || 'weighted_amount coverage top_10_share',
            [revenue, revenue_yoy_pct, gross_margin_pct, gross_margin_yoy_bps, operating_expense,
             operating_contribution, contribution_margin_pct, forecast_accuracy_pct, gross_amount,
             weighted_amount, coverage, top_10_share]
     FROM executive_kpis ORDER BY period DESC LIMIT 1)
    UNION ALL
    (SELECT 'executive_kpis', 'Six months earlier', 'coverage', [coverage]
     FROM executive_kpis
     QUALIFY date_diff('month', strptime(period, '%Y-%m'), strptime(max(period) OVER (), '%Y-%m')) = 6)
    UNION ALL
    (SELECT 'margin_bridge', member_name, 'mix_change mix_effect_bps rate_effect_bps',
            [mix_change, mix_effect_bps, rate_effect_bps]
     FROM margin_bridge
     QUALIFY year = max(year) OVER () AND dimension_type = 'Product'
     ORDER BY mix_change DESC, member_name LIMIT 2)
    UNION ALL
    (SELECT 'customer_portfolio', customer_id, 'revenue revenue_rank gross_margin_pct margin_change_bps',
            [revenue, revenue_rank, gross_margin_pct, margin_change_bps]
     FROM customer_portfolio ORDER BY year DESC, margin_change_bps, customer_id LIMIT 1)
    UNION ALL
    (SELECT 'regional_scorecard', region, 'forecast_accuracy_pct revenue_yoy_pct gross_margin_pct coverage',
            [forecast_accuracy_pct, revenue_yoy_pct, gross_margin_pct, coverage]
     FROM regional_scorecard ORDER BY period DESC, forecast_accuracy_pct, region LIMIT 1)
    UNION ALL
    (SELECT 'opex_management', format('{} / {}', department, account) AS line,
            'forecast_variance ytd_variance material_months_6',
            [forecast_variance, ytd_variance, material_months_6]
     FROM opex_management
     QUALIFY period = max(period) OVER () AND classification = 'Structural Overrun'
     ORDER BY forecast_variance, line LIMIT 1)
    UNION ALL
    (SELECT 'scenario_analysis', scenario_name,
            'revenue gross_margin_pct operating_expense operating_contribution',
            [revenue, gross_margin_pct, operating_expense, operating_contribution]
     FROM scenario_analysis)
    UNION ALL
    (SELECT 'issue_register', issue_id, 'actual_value threshold', [actual_value, threshold]
     FROM issue_register QUALIFY period = max(period) OVER ())
) statements(section, subject, figures, numbers)
