-- uses: customer_years
SELECT *,
       CASE WHEN margin_change_bps > 100 THEN 'Improving'
            WHEN margin_change_bps < -100 THEN 'Deteriorating' ELSE 'Stable' END AS profitability_trend,
       CASE WHEN revenue_rank <= greatest(10, ceil(count(*) OVER (PARTITION BY year) / 4))
                 AND (gross_margin_pct >= company_margin_pct OR margin_change_bps <= -500)
            THEN if(gross_margin_pct >= company_margin_pct,
                    'High Revenue / High Margin', 'High Revenue / Deteriorating Margin')
            WHEN margin_change_bps > 100 AND gross_profit_growth_pct > 0 THEN 'Improving Profitability'
            WHEN revenue_growth_pct < 0.05 AND gross_margin_pct < company_margin_pct
            THEN 'Low Growth / Low Margin'
            ELSE 'Core / Monitor' END AS profitability_segment
FROM (
    SELECT year, customer_id, customer_name, segment, region, revenue, gross_profit, gross_margin_pct,
           revenue / nullif(lag(revenue) OVER history, 0) - 1 AS revenue_growth_pct,
           gross_profit / nullif(lag(gross_profit) OVER history, 0) - 1 AS gross_profit_growth_pct,
           (gross_margin_pct - lag(gross_margin_pct) OVER history) * 10000 AS margin_change_bps,
           revenue / nullif(sum(revenue) OVER peers, 0) AS revenue_share,
           dense_rank() OVER (peers ORDER BY revenue DESC) AS revenue_rank,
           dense_rank() OVER (peers ORDER BY gross_profit DESC) AS gross_profit_rank,
           sum(gross_profit) OVER peers / nullif(sum(revenue) OVER peers, 0) AS company_margin_pct
    FROM customer_years
    WINDOW history AS (PARTITION BY customer_id ORDER BY year), peers AS (PARTITION BY year)
)
