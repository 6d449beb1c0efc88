-- uses: executive_kpis, customer_portfolio, regional_scorecard, opex_management, margin_bridge
WITH latest AS (SELECT max(period) AS period, max(period)[:4]::INTEGER AS year FROM executive_kpis)
SELECT unnest(ids) AS evidence_id, unnest(numbers) AS value, unnest(units) AS unit, entity_id
FROM (
    (SELECT ['FOCUS_CUSTOMER_MARGIN_CHANGE', 'FOCUS_CUSTOMER_REVENUE'], [margin_change_bps, revenue],
            ['basis_points', 'currency'], 'CUSTOMER_' || customer_id
     FROM customer_portfolio JOIN latest USING (year)
     ORDER BY margin_change_bps, customer_id LIMIT 1)
    UNION ALL
    (SELECT ['WEST_FORECAST_ACCURACY', 'WEST_PIPELINE_COVERAGE'], [forecast_accuracy_pct, coverage],
            ['percentage', 'ratio'], 'REGION_WEST'
     FROM regional_scorecard JOIN latest USING (period)
     WHERE region = 'West')
    UNION ALL
    (SELECT ['FOCUS_OPEX_OVERRUN', 'FOCUS_OPEX_PERSISTENCE'], [forecast_variance, material_months_6],
            ['currency', 'count'],
            rtrim(regexp_replace(upper(replace(
                format('DEPARTMENT_ACCOUNT_{}_{}', department, account), 'ß', 'ss'
            )), '[^A-Z0-9]+', '_', 'g'), '_')
     FROM opex_management JOIN latest USING (period)
     WHERE classification = 'Structural Overrun'
     ORDER BY forecast_variance, department, account LIMIT 1)
    UNION ALL
    (SELECT [format('MARGIN_{}_MIX_EFFECT', n), format('MARGIN_{}_MARGIN_RATE_EFFECT', n)],
            [mix_effect_bps, rate_effect_bps], ['basis_points', 'basis_points'],
            'PRODUCT_' || array_to_string(regexp_extract_all(upper(member_name), '[^ ]+'), '_')
     FROM (
         SELECT *, row_number() OVER (
                    ORDER BY abs(mix_effect_bps) + abs(rate_effect_bps) DESC, member_name) AS n
         FROM margin_bridge JOIN latest USING (year)
         WHERE dimension_type = 'Product'
     )
     WHERE n <= 2)
) items(ids, numbers, units, entity_id)
