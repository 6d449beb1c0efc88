-- uses: customer_portfolio
SELECT format('ISS-CUSTOMER-{}-{}', year, customer_id) AS issue_id, format('{}-12', year) AS period,
       customer_name AS entity_name, margin_change_bps AS actual_value,
       if(actual_value < -1000, 'High', 'Medium') AS severity,
       format('Revenue rank {}', revenue_rank) AS supporting_metric
FROM customer_portfolio
WHERE revenue_rank <= 10 AND actual_value < -500
