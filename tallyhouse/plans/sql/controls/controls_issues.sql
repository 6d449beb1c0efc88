-- uses: issue_register, months, opex_management, mart_sizes
SELECT * FROM (VALUES
    ('issue_register_id_unique', (SELECT count(*) - count(DISTINCT issue_id) FROM issue_register)),
    ('issue_register_valid_periods', (SELECT count(*) FROM issue_register ANTI JOIN months USING (period))),
    ('issue_register_valid_regions',
     (SELECT count(*) FROM issue_register ANTI JOIN crm_customers ON entity_name = region
      WHERE entity_type = 'Region')),
    ('issue_register_valid_customers',
     (SELECT count(*) FROM issue_register ANTI JOIN crm_customers ON entity_name = customer_name
      WHERE entity_type = 'Customer')),
    ('issue_register_valid_opex_entities',
     (SELECT count(*) FROM issue_register
      ANTI JOIN (SELECT period, format('{} / {}', department, account) AS entity_name FROM opex_management)
      USING (period, entity_name)
      WHERE entity_type = 'Department / Account')),
    ('v2_marts_nonempty',
     (SELECT min(row_count) = 0 FROM mart_sizes WHERE name <> 'scenario_analysis')::BIGINT)
) results(check_name, failure_count)
