-- uses: corporate_expenses
SELECT *, sum(forecast_variance) OVER (series ROWS 2 PRECEDING) AS rolling_3m_variance,
       sum(forecast_variance) OVER (PARTITION BY department, account, period[:4] ORDER BY period)
           AS ytd_variance,
       (sum(material::INTEGER) OVER (series ROWS 5 PRECEDING))::INTEGER AS material_months_6,
       CASE WHEN NOT material THEN 'Within Tolerance'
            WHEN material_months_6 < 4 THEN 'Potential Timing Issue'
            ELSE 'Structural Overrun' END AS classification
FROM (
    SELECT *, forecast_variance <= -10000
              OR (forecast_amount <> 0 AND 20 * forecast_variance <= -abs(forecast_amount)) AS material
    FROM corporate_expenses
)
WINDOW series AS (PARTITION BY department, account ORDER BY period)
