-- uses: controls_load, controls_references, controls_values, controls_marts, controls_issues
SELECT *, if(failure_count = 0, 'PASS', 'FAIL') AS result
FROM (
    SELECT 'V1' AS control_layer, *
    FROM (FROM controls_load UNION ALL FROM controls_references UNION ALL FROM controls_values)
    UNION ALL
    SELECT 'V2', * FROM (FROM controls_marts UNION ALL FROM controls_issues)
)
