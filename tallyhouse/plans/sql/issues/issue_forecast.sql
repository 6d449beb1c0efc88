-- uses: forecast_accuracy
SELECT format('ISS-FORECAST-{}{}-{}', period[:4], period[6:], upper(replace(entity_name, 'ß', 'ss')))
           AS issue_id,
       period, entity_name, accuracy_pct AS actual_value,
       if(actual_value < 0.75, 'High', 'Medium') AS severity,
       format('Bias {}%', round((100 * bias_pct)::DECIMAL(38, 9), 1)::VARCHAR) AS supporting_metric
FROM forecast_accuracy
WHERE entity_type = 'Region' AND entity_name IS NOT NULL AND actual_value < 0.85
