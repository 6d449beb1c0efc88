-- uses: customer_years
SELECT customer_id, customer_name, was.gross_profit AS prior_gross_profit,
       now.gross_profit AS current_gross_profit,
       current_gross_profit - prior_gross_profit AS gross_profit_change,
       was.gross_margin_pct AS prior_margin_pct, now.gross_margin_pct AS current_margin_pct,
       current_margin_pct - prior_margin_pct AS margin_change,
       dense_rank() OVER (ORDER BY gross_profit_change DESC) AS improvement_rank,
       dense_rank() OVER (ORDER BY gross_profit_change) AS deterioration_rank
FROM (FROM customer_years WHERE year = 2024) was
JOIN (FROM customer_years WHERE year = 2025) now USING (customer_id, customer_name)
