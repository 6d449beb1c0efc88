-- uses: ledger_lines
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(year) = 0, 'year', NULL), if(grouping(region) = 0, 'region', NULL),
           if(grouping(segment) = 0, 'segment', NULL), if(grouping(product_id) = 0, 'product_id', NULL),
           if(grouping(department) = 0, 'department', NULL)), ''), 'total') AS grouped_by,
       year, region, segment, product_id, department, sum(sales) AS revenue,
       sum(sales + cost) AS gross_profit, sum(sales + cost + expense) AS operating_contribution,
       gross_profit / nullif(revenue, 0) AS gross_margin_pct, sum(actual - budget) AS budget_variance,
       sum(actual - forecast) AS forecast_variance,
       count(DISTINCT customer_id) FILTER (posted AND category = 'Revenue') AS customer_count
FROM ledger_lines
GROUP BY CUBE (year, region, segment, product_id, department)
HAVING count(*) > 0
