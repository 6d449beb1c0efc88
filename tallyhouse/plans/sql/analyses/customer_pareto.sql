-- uses: customer_portfolio
SELECT year, customer_id, customer_name, revenue, revenue_rank, revenue_share,
       sum(revenue) OVER (peers ORDER BY revenue_rank, customer_id) / nullif(sum(revenue) OVER peers, 0)
           AS cumulative_revenue_share
FROM customer_portfolio
WINDOW peers AS (PARTITION BY year)
