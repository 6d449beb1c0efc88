-- uses: customer_years
SELECT * EXCLUDE (cogs), 1e6 * support_tickets / nullif(revenue, 0) AS tickets_per_million,
       1e6 * implementation_hours / nullif(revenue, 0) AS hours_per_million
FROM customer_years
