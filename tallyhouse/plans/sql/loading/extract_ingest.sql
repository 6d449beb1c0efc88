-- uses: delivered_records
SELECT file_id, extract_name, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM delivered_records
GROUP BY ALL
