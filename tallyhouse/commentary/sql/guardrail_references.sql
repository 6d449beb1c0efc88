-- uses: distinct_drafts, draft_insights, packet_issues, packet_evidence
SELECT draft_id, insight_no, violation, reference
FROM (
    SELECT draft_id, packet_id, insight_no, 'unknown_issue', unnest(issue_ids) FROM draft_insights
    UNION SELECT draft_id, packet_id, insight_no, 'unknown_evidence', unnest(evidence_ids) FROM draft_insights
    UNION SELECT draft_id, packet_id, insight_no, 'unknown_entity', unnest(entity_ids) FROM draft_insights
    UNION SELECT draft_id, packet_id, 0, 'unknown_fact', unnest(known_facts) FROM distinct_drafts
) cited(draft_id, packet_id, insight_no, violation, reference)
ANTI JOIN (
    SELECT packet_id, unnest(['unknown_issue', 'unknown_entity']), unnest([issue_id, entity_id])
    FROM packet_issues
    UNION
    SELECT packet_id, unnest(['unknown_evidence', 'unknown_fact', 'unknown_entity']),
           unnest([evidence_id, evidence_id, entity_id])
    FROM packet_evidence
) held(packet_id, violation, reference) USING (packet_id, violation, reference)
WHERE reference IS NOT NULL
UNION ALL
SELECT draft_id, 0, 'duplicate_insight', insight_id
FROM draft_insights
GROUP BY draft_id, insight_id HAVING count(insight_id) > 1
UNION ALL
SELECT draft_id, 0, 'no_priority_issues', ''
FROM distinct_drafts ANTI JOIN packet_issues USING (packet_id)
WHERE len(top_insights) > 0
