-- A value is shown as a whole number of steps, such as tenths of a million; halves go to even.
-- uses: packet_evidence
SELECT packet_id, item_no, evidence_id,
       if(value < 0, '-', '') || if(unit = 'currency', '$', '')
       || CASE WHEN step = 1000000 THEN format('{:,}', steps)
               WHEN unit = 'ratio' THEN format('{}.{:02d}', steps // 100, steps % 100)
               ELSE format('{}.{}', steps // 10, steps % 10) END
       || suffix AS display_value
FROM (
    SELECT *, (abs(value)::DECIMAL(30, 6) * 1000000)::BIGINT AS millionths,
           CASE WHEN unit = 'currency' AND abs(value) >= 1000000 THEN 'M'
                WHEN unit = 'currency' AND abs(value) >= 1000 THEN 'K'
                WHEN unit = 'percentage' THEN '%' WHEN unit = 'basis_points' THEN ' bps'
                WHEN unit = 'ratio' THEN 'x' ELSE '' END AS suffix,
           CASE suffix WHEN 'M' THEN 100000000000 WHEN 'K' THEN 100000000 WHEN '%' THEN 1000
                WHEN 'x' THEN 10000 ELSE 1000000 END AS step,
           (millionths + step // 2 - 1 + millionths // step % 2) // step AS steps
    FROM packet_evidence
)
