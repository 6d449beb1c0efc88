-- uses: packet_issues, packet_evidence
SELECT * EXCLUDE (item_no)
FROM (
    SELECT packet_id, entity_id, entity_type, entity_name, 'issue' AS origin, item_no FROM packet_issues
    UNION ALL
    SELECT packet_id, entity_id,
           upper(split_part(entity_id, '_', 1)[:1]) || lower(split_part(entity_id, '_', 1)[2:]),
           entity_name, 'evidence', item_no
    FROM packet_evidence
)
WHERE entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY packet_id, entity_id ORDER BY origin DESC, item_no DESC) = 1
