-- uses: issue_margin, issue_forecast, issue_coverage, issue_opex, issue_customer, issue_concentration
SELECT issue_id, period, issue_type, entity_type, entity_name, metric, actual_value,
       threshold::DOUBLE AS threshold, severity, supporting_metric,
       if(code = 'CONCENTRATION', 'Monitor', 'Open') AS status
FROM (
    FROM issue_margin UNION ALL FROM issue_forecast UNION ALL FROM issue_coverage
    UNION ALL FROM issue_opex UNION ALL FROM issue_customer UNION ALL FROM issue_concentration
)
JOIN (
    VALUES ('MARGIN', 'Margin Deterioration', 'Company', 'Gross Margin YoY Change (bps)', -200),
           ('FORECAST', 'Forecast Accuracy Deterioration', 'Region', 'Forecast Accuracy', 0.85),
           ('PIPELINE', 'Pipeline Coverage Weakness', 'Company', 'Weighted Pipeline Coverage', 0.75),
           ('OPEX', 'Structural OpEx Overrun', 'Department / Account', 'Forecast Variance', -10000),
           ('CUSTOMER', 'Customer Profitability Deterioration', 'Customer',
            'Gross Margin Change (bps)', -500),
           ('CONCENTRATION', 'Customer Concentration Risk', 'Company',
            'Top 10 Customer Revenue Share', 0.25)
) rules(code, issue_type, entity_type, metric, threshold) ON code = split_part(issue_id, '-', 2)
