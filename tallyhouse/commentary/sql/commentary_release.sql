-- uses: distinct_drafts, trust_gate, commentary_field_check
-- uses: guardrail_references, guardrail_priority, guardrail_prose
SELECT draft_id, packet_id, p.period,
       CASE WHEN p.packet_id IS NULL THEN 'unknown_packet'
            WHEN NOT trusted THEN 'trusted_data_validation_failed'
            WHEN len(issues) = 0 THEN 'no_priority_issues'
            WHEN NOT valid THEN 'provider_generation_failed'
            WHEN flagged.draft_id IS NOT NULL THEN 'business_guardrail_failed'
            ELSE 'released' END AS status,
       if(status = 'released', len(top_insights), 0) AS published_insights
FROM distinct_drafts
JOIN commentary_field_check USING (draft_id)
LEFT JOIN review_packets p USING (packet_id)
LEFT JOIN trust_gate USING (packet_id)
LEFT JOIN (
    SELECT draft_id FROM guardrail_references
    UNION SELECT draft_id FROM guardrail_priority
    UNION SELECT draft_id FROM guardrail_prose
) flagged USING (draft_id)
