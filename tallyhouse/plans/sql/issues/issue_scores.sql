-- uses: scored_issues
SELECT unit_id, issue_id, priority_score, priority_reasons, minimum_priority
FROM scored_issues
WHERE unit_id IS NOT NULL
