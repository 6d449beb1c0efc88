-- uses: loadable_postings
SELECT period, account, department, coalesce(sum(amount) FILTER (NOT late), 0) AS amount_before,
       coalesce(sum(amount), 0) AS amount_after, count(*) FILTER (late) AS added_postings,
       bool_or(bool_or(late)) OVER (PARTITION BY period) AS period_rewritten,
       count(DISTINCT late) = 2 AS restated
FROM (SELECT DISTINCT *, recorded_at >= TIMESTAMP '2025-10-06' AS late FROM loadable_postings)
GROUP BY period, account, department
