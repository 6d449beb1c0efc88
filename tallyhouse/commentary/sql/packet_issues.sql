SELECT packet_id, generate_subscripts(issues, 1) AS item_no, unnest(issues, max_depth := 2)
FROM review_packets
