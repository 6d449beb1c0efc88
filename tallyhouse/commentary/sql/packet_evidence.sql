SELECT packet_id, generate_subscripts(evidence, 1) AS item_no, unnest(evidence, max_depth := 2)
FROM review_packets
