-- uses: distinct_drafts
SELECT draft_id, packet_id, insight_no, unnest(insight)
FROM (
    SELECT draft_id, packet_id, generate_subscripts(top_insights, 1) AS insight_no,
           unnest(top_insights) AS insight
    FROM distinct_drafts
)
WHERE insight IS NOT NULL
