-- uses: distinct_drafts, draft_insights
WITH lists AS (
    SELECT draft_id, unnest(['known_facts', 'unresolved_questions', 'recommended_actions',
                             'confidence_notes']) AS field,
           unnest([known_facts, unresolved_questions, recommended_actions, confidence_notes]) AS items,
           unnest([0, 0, 0, 1]) AS low, unnest([15, 10, 10, 8]) AS high
    FROM distinct_drafts
    UNION ALL
    SELECT draft_id, unnest(['issue_ids', 'evidence_ids', 'entity_ids', 'recommended_follow_up']),
           unnest([issue_ids, evidence_ids, coalesce(entity_ids, []), recommended_follow_up]),
           unnest([1, 1, 0, 1]), unnest([6, 10, 10, 4])
    FROM draft_insights
), checks AS (
    SELECT draft_id, field,
           len(items) BETWEEN low AND high AND list_count(items) = len(items)
           AND (field NOT LIKE '%ids' OR list_unique(items) = len(items))
           AND (field <> 'known_facts'
                OR len([f FOR f IN items IF f = '' OR f <> upper(f) OR contains(f, ' ')]) = 0) AS sound
    FROM lists
    UNION ALL
    SELECT draft_id, unnest(['executive_summary', 'top_insights']),
           unnest([length(executive_summary) BETWEEN 20 AND 700,
                   len(top_insights) <= 8 AND list_count(top_insights) = len(top_insights)])
    FROM distinct_drafts
    UNION ALL
    SELECT draft_id,
           unnest(['insight_id', 'title', 'summary', 'business_implication', 'priority', 'category']),
           unnest([regexp_full_match(insight_id, 'AI-[A-Z0-9-]+'), length(title) BETWEEN 5 AND 120,
                   length(summary) BETWEEN 15 AND 500, length(business_implication) BETWEEN 10 AND 400,
                   priority IN ('high', 'medium', 'low'),
                   category IN ('margin', 'customer', 'forecast', 'pipeline', 'opex', 'concentration',
                                'cross-functional')])
    FROM draft_insights
)
SELECT draft_id, bool_and(sound IS TRUE) AS valid,
       coalesce(list_sort(list(DISTINCT field) FILTER (sound IS NOT TRUE)), []) AS broken_fields
FROM checks
GROUP BY draft_id
