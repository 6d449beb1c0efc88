-- uses: reported_issues
SELECT unit_id, issue_id, period, issue_type, lower(severity) AS minimum_priority,
       round((
           CASE severity WHEN 'High' THEN 60 WHEN 'Medium' THEN 35 ELSE 15 END
           + coalesce([14, 13, 12, 10, 9, 7][kind], 5)
           + least(20, 20 * abs(actual_value - threshold) / greatest(abs(threshold), 1e-9))
           + if(kind <= 2, 8, 0) + if(entity_type = 'Company', 6, 0)
           + 2 * least(coalesce(material_months, 0), 6) + greatest(0, 11 - coalesce(revenue_rank, 11))
       )::DECIMAL(18, 9), 3)::DOUBLE AS priority_score,
       list_filter([
           lower(severity) || ' deterministic severity',
           'material threshold breach',
           if(kind <= 2, 'forward-looking relevance', NULL),
           if(entity_type = 'Company', 'company-wide impact', NULL),
           if(material_months IS NULL, NULL, 'persistent trailing-period breach'),
           if(revenue_rank IS NULL, NULL, 'revenue concentration relevance')
       ], lambda reason: reason IS NOT NULL) AS priority_reasons
FROM (
    SELECT *,
           list_position([
               'Pipeline Coverage Weakness', 'Forecast Accuracy Deterioration', 'Margin Deterioration',
               'Customer Profitability Deterioration', 'Structural OpEx Overrun',
               'Customer Concentration Risk'
           ], issue_type) AS kind,
           try_cast(regexp_extract(if(kind = 5, supporting_metric, ''), '([0-9]+) material months', 1)
                    AS DOUBLE) AS material_months,
           try_cast(regexp_extract(if(kind = 4, supporting_metric, ''), 'Revenue rank ([0-9]+)', 1)
                    AS DOUBLE) AS revenue_rank
    FROM reported_issues
    WHERE severity IN ('High', 'Medium', 'Low') AND isfinite(actual_value) AND isfinite(threshold)
)
