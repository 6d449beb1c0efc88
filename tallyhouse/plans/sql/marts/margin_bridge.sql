-- uses: ledger_lines
SELECT *, (gross_margin_pct - lag(gross_margin_pct) OVER history) * 10000 AS margin_change_bps,
       revenue_mix_pct - lag(revenue_mix_pct) OVER history AS mix_change,
       mix_change * lag(gross_margin_pct) OVER history * 10000 AS mix_effect_bps,
       revenue_mix_pct * margin_change_bps AS rate_effect_bps
FROM (
    SELECT year, dimension_type, [product_name, region, segment][n] AS member_name,
           sum(sales) AS revenue, sum(sales + cost) AS gross_profit,
           gross_profit / nullif(revenue, 0) AS gross_margin_pct,
           revenue / nullif(sum(sum(sales)) OVER (PARTITION BY year, dimension_type), 0)
               AS revenue_mix_pct
    FROM (
        SELECT *, unnest(['Product', 'Region', 'Customer Segment']) AS dimension_type,
               unnest([1, 2, 3]) AS n
        FROM ledger_lines
    )
    WHERE posted AND [product_id, customer_id, customer_id][n] IS NOT NULL
    GROUP BY year, dimension_type, member_name
)
WINDOW history AS (PARTITION BY dimension_type, member_name ORDER BY year)
