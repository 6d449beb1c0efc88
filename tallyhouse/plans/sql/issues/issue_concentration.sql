-- uses: customer_concentration
SELECT format('ISS-CONCENTRATION-{}{}', period[:4], period[6:]) AS issue_id, period,
       'Company Total' AS entity_name, top_10_share AS actual_value,
       if(actual_value > 0.35, 'High', 'Medium') AS severity,
       format('HHI {}.0', round(hhi::DECIMAL(38, 9))::VARCHAR) AS supporting_metric
FROM customer_concentration
WHERE actual_value > 0.25
