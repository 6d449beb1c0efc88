-- uses: distinct_drafts, draft_insights
SELECT draft_id, field, insight_no, item_no,
       regexp_matches(prose, '(^|[^A-Za-z_-])-?\p{Nd}') AS numeric_claim,
       regexp_matches(
           translate(prose, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '(^|[^\pL\pN_])(caused|causes|causing|because of|due to|led to|resulted in|driven by'
           || '|responsible for)($|[^\pL\pN_])'
       ) AS causal_claim
FROM (
    SELECT draft_id, 'executive_summary' AS field, 0 AS insight_no, 0 AS item_no, executive_summary AS prose
    FROM distinct_drafts
    UNION ALL
    SELECT draft_id, unnest(['title', 'summary', 'business_implication']), insight_no, 0,
           unnest([title, summary, business_implication])
    FROM draft_insights
    UNION ALL
    SELECT draft_id, field, insight_no, generate_subscripts(items, 1), unnest(items)
    FROM (
        SELECT draft_id, unnest(['unresolved_questions', 'recommended_actions', 'confidence_notes']), 0,
               unnest([unresolved_questions, recommended_actions, confidence_notes])
        FROM distinct_drafts
        UNION ALL
        SELECT draft_id, 'recommended_follow_up', insight_no, recommended_follow_up FROM draft_insights
    ) lists(draft_id, field, insight_no, items)
)
WHERE numeric_claim OR causal_claim
