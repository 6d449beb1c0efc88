SELECT packet_id, period, len(failed_controls) AS failed_control_count,
       failed_control_count = 0 AND marts_present AS controls_passed, len(totals) AS checked_measures,
       [t.measure FOR t IN failing IF t.measure IS NOT NULL] AS failed_measures,
       len(failing) = 0 AS reconciled, controls_passed AND reconciled AS trusted
FROM (
    SELECT *, list_filter(totals, lambda t: (
               abs(t.source_total - t.fact_total) <= 0.01 AND abs(t.fact_total - t.mart_total) <= 0.01
               AND abs(t.source_total - t.mart_total) <= 0.01) IS NOT TRUE) AS failing
    FROM review_packets
)
