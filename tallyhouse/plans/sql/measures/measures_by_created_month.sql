-- uses: deals, months
SELECT month AS period, product_id,
       count(*) FILTER (created_period = month) AS created_count,
       sum(if(created_period = month, gross, 0)) AS created_gross,
       sum(if(created_period = month, weighted, 0)) AS created_weighted,
       count(*) FILTER (d.period = month) AS closing_count,
       sum(if(d.period = month, gross, 0)) AS closing_gross,
       sum(if(d.period = month, weighted, 0)) AS closing_weighted,
       sum(if(created_period <= month AND d.period > month, weighted, 0)) AS open_weighted
FROM (SELECT *, unnest((SELECT list(period) FROM months)) AS month FROM deals) d
GROUP BY month, product_id
