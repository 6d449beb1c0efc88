-- uses: citable_issues
SELECT * FROM citable_issues WHERE unit_id IS NOT NULL
