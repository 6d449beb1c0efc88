-- uses: distinct_drafts, guardrail_prose
SELECT drafted_at::DATE AS drafted_date, writer, count(DISTINCT draft_id) AS draft_count,
       count(DISTINCT draft_id) FILTER (numeric_claim) AS numeric_drafts,
       count(DISTINCT draft_id) FILTER (causal_claim) AS causal_drafts,
       count(*) FILTER (field IS NULL) AS clean_drafts
FROM distinct_drafts LEFT JOIN guardrail_prose USING (draft_id)
GROUP BY ALL
