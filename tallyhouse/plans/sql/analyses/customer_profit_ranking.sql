-- uses: customer_years
SELECT * EXCLUDE (active_users),
       dense_rank() OVER (PARTITION BY year ORDER BY gross_profit DESC) AS gross_profit_rank
FROM customer_years
