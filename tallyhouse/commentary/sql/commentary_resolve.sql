-- uses: draft_insights
SELECT draft_id, insight_no, insight_id, title, period,
       [{'evidence_id': e.evidence_id, 'metric': e.metric, 'value': e.value, 'unit': e.unit}
        FOR e IN found_evidence IF e IS NOT NULL] AS evidence,
       [{'issue_id': i.issue_id, 'issue_type': i.issue_type, 'severity': i.severity,
         'entity_name': i.entity_name}
        FOR i IN found_issues IF i IS NOT NULL] AS issues,
       len(found_evidence) - list_count(found_evidence) + len(found_issues) - list_count(found_issues)
           AS unresolved_count
FROM (
    SELECT draft_id, insight_no, insight_id, title, period,
           list_transform(coalesce(evidence_ids, []), lambda cited:
               list_filter(evidence, lambda e: e.evidence_id = cited)[-1]) AS found_evidence,
           list_transform(coalesce(issue_ids, []), lambda cited:
               list_filter(issues, lambda i: i.issue_id = cited)[-1]) AS found_issues
    FROM draft_insights JOIN review_packets USING (packet_id)
)
