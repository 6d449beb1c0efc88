-- uses: executive_kpis, customer_portfolio, customer_concentration, margin_bridge, forecast_accuracy
-- uses: opportunity_stages, opex_management, regional_scorecard, issue_register, scenario_analysis
SELECT 'executive_kpis' AS name, count(*) AS row_count FROM executive_kpis
UNION ALL SELECT 'customer_portfolio', count(*) FROM customer_portfolio
UNION ALL SELECT 'customer_concentration', count(*) FROM customer_concentration
UNION ALL SELECT 'margin_bridge', count(*) FROM margin_bridge
UNION ALL SELECT 'forecast_accuracy', count(*) FROM forecast_accuracy
UNION ALL SELECT 'opportunity_stages', count(*) FROM opportunity_stages
UNION ALL SELECT 'opex_management', count(*) FROM opex_management
UNION ALL SELECT 'regional_scorecard', count(*) FROM regional_scorecard
UNION ALL SELECT 'issue_register', count(*) FROM issue_register
UNION ALL SELECT 'scenario_analysis', count(*) FROM scenario_analysis
