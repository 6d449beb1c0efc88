-- uses: opex_management
SELECT replace(upper(replace(
           format('ISS-OPEX-{}{}-{}-{}', period[:4], period[6:], department, account), 'ß', 'ss'
       )), ' ', '-') AS issue_id,
       period, format('{} / {}', department, account) AS entity_name,
       forecast_variance::DOUBLE AS actual_value, if(actual_value <= -20000, 'High', 'Medium') AS severity,
       format('{} material months in trailing 6', material_months_6) AS supporting_metric
FROM opex_management
WHERE material AND material_months_6 >= 4
