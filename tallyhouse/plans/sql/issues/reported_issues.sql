-- The issues of other units, and our own of the latest month under a null unit.
-- uses: issue_register, executive_kpis
SELECT DISTINCT * FROM unit_issues
UNION ALL BY NAME
SELECT * FROM issue_register WHERE period = (SELECT max(period) FROM executive_kpis)
