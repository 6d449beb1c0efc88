-- uses: draft_insights, packet_issues
SELECT draft_id, insight_no, insight_id, priority, ['low', 'medium', 'high'][needed] AS required_priority,
       if(given < needed, 'downgrade', 'upgrade') AS violation
FROM (
    SELECT draft_id, insight_no, insight_id, priority,
           list_position(['low', 'medium', 'high'], priority) AS given,
           max(list_position(['Low', 'Medium', 'High'], severity)) AS needed
    FROM (SELECT *, unnest(issue_ids) AS issue_id FROM draft_insights)
    JOIN (
        FROM packet_issues QUALIFY item_no = max(item_no) OVER (PARTITION BY packet_id, issue_id)
    ) USING (packet_id, issue_id)
    GROUP BY ALL
)
WHERE given < needed OR (given = 3 AND needed < 3)
