-- uses: ledger_lines
SELECT period, region, row_number() OVER (peers ORDER BY shortfall DESC, customer_id) AS driver_rank,
       * EXCLUDE (period, region), shortfall / sum(shortfall) OVER peers AS shortfall_share
FROM (
    SELECT period, region, customer_id, sum(sales) AS actual_revenue,
           sum(forecast_sales) AS forecast_revenue, forecast_revenue - actual_revenue AS shortfall
    FROM ledger_lines
    GROUP BY period, region, customer_id
)
WHERE customer_id IS NOT NULL AND shortfall > 0
WINDOW peers AS (PARTITION BY period, region)
QUALIFY driver_rank <= 10
