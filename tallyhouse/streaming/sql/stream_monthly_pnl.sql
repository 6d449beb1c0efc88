-- uses: loadable_postings
SELECT period, count(*) AS posting_count,
       coalesce(sum(amount) FILTER (account_category = 'Revenue'), 0) AS revenue,
       coalesce(sum(amount) FILTER (account_category = 'COGS'), 0) AS cogs,
       coalesce(sum(amount) FILTER (account_category = 'OpEx'), 0) AS operating_expense,
       coalesce(sum(amount), 0) AS operating_contribution,
       (revenue + cogs) / nullif(revenue, 0) AS gross_margin_pct
FROM (SELECT DISTINCT * FROM loadable_postings)
GROUP BY period
