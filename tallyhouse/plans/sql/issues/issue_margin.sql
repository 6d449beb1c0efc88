-- uses: executive_kpis
SELECT format('ISS-MARGIN-{}{}', period[:4], period[6:]) AS issue_id, period,
       'Company Total' AS entity_name, gross_margin_yoy_bps AS actual_value,
       if(actual_value < -400, 'High', 'Medium') AS severity,
       format('Revenue YoY {}%', round((100 * revenue_yoy_pct)::DECIMAL(38, 9), 1)::VARCHAR)
           AS supporting_metric
FROM executive_kpis
WHERE actual_value < -200
