-- uses: pnl_trend, actual_vs_forecast, actual_vs_budget, customer_revenue_growth
-- uses: customer_profit_ranking, customer_margin_trend, product_revenue_mix, regional_performance
-- uses: forecast_error_trend, coverage_trend, department_opex_variance, customer_pareto
-- uses: profitability_movers, operational_drivers
SELECT 'pnl_trend' AS output_name, count(*) AS row_count FROM pnl_trend
UNION ALL SELECT 'actual_vs_forecast', count(*) FROM actual_vs_forecast
UNION ALL SELECT 'actual_vs_budget', count(*) FROM actual_vs_budget
UNION ALL SELECT 'customer_revenue_growth', count(*) FROM customer_revenue_growth
UNION ALL SELECT 'customer_profit_ranking', count(*) FROM customer_profit_ranking
UNION ALL SELECT 'customer_margin_trend', count(*) FROM customer_margin_trend
UNION ALL SELECT 'product_revenue_mix', count(*) FROM product_revenue_mix
UNION ALL SELECT 'regional_performance', count(*) FROM regional_performance
UNION ALL SELECT 'forecast_error_trend', count(*) FROM forecast_error_trend
UNION ALL SELECT 'coverage_trend', count(*) FROM coverage_trend
UNION ALL SELECT 'department_opex_variance', count(*) FROM department_opex_variance
UNION ALL SELECT 'customer_pareto', count(*) FROM customer_pareto
UNION ALL SELECT 'profitability_movers', count(*) FROM profitability_movers
UNION ALL SELECT 'operational_drivers', count(*) FROM operational_drivers
