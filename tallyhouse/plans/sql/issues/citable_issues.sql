-- uses: reported_issues
SELECT unit_id, issue_id, 'ISSUE_' || ids[1] AS evidence_id,
       if(entity_type = 'Customer' AND contains(issue_id, 'CUST'),
          'CUSTOMER_' || string_split(issue_id, '-')[-1], ids[2] || '_' || ids[3]) AS entity_id,
       actual_value AS value,
       CASE WHEN metric = 'Forecast Variance' THEN 'currency'
            WHEN contains(metric, 'bps') THEN 'basis_points'
            WHEN contains(metric, 'Coverage') THEN 'ratio' ELSE 'percentage' END AS unit
FROM (
    SELECT *, list_transform([issue_id, entity_type, entity_name], lambda part:
               trim(regexp_replace(upper(replace(part, 'ß', 'ss')), '[^A-Z0-9]+', '_', 'g'), '_')) AS ids
    FROM reported_issues
)
