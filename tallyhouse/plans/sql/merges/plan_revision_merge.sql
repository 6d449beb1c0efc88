SELECT unnest(coalesce(r.cell, p.key)),
       coalesce(if(revision_id IS NULL, opening, r.forecast_amount), 0) AS forecast_amount, revision_id,
       CASE WHEN revision_id IS NULL THEN 'kept' WHEN p.key IS NULL THEN 'inserted' ELSE 'updated' END
           AS change
FROM (
    SELECT struct_pack(period, account, department, customer_id, product_id, scenario_version) AS key,
           sum(forecast_amount) AS opening
    FROM (SELECT DISTINCT * FROM epm_plan)
    GROUP BY key
) p
FULL JOIN (
    SELECT struct_pack(period, account, department, customer_id, product_id, scenario_version) AS cell, *
    FROM plan_revisions
    QUALIFY row_number() OVER (PARTITION BY cell ORDER BY submitted_at DESC, revision_id DESC) = 1
) r ON p.key IS NOT DISTINCT FROM r.cell
WHERE withdrawn IS NOT TRUE
