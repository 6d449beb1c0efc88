-- uses: executive_kpis
SELECT format('ISS-PIPELINE-{}{}', period[:4], period[6:]) AS issue_id, period,
       'Company Total' AS entity_name, coverage AS actual_value,
       if(coverage < 0.60, 'High', 'Medium') AS severity,
       format('Weighted pipeline {}', round(weighted_amount)::VARCHAR) AS supporting_metric
FROM executive_kpis
WHERE coverage < 0.75
