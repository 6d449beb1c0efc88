-- uses: scored_issues
SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY priority_score DESC, issue_id) AS priority_rank
FROM (
    SELECT *
    FROM (
        SELECT unit_id, issue_id, period, issue_type, priority_score, minimum_priority,
               row_number() OVER (
                   PARTITION BY unit_id, period, issue_type ORDER BY priority_score DESC, issue_id
               ) = 1 AS type_leader
        FROM scored_issues
        QUALIFY period = max(period) OVER (PARTITION BY unit_id)
    )
    QUALIFY row_number() OVER (
        PARTITION BY unit_id ORDER BY type_leader DESC, priority_score DESC, issue_id
    ) <= 12
)
