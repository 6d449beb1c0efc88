-- uses: selected_issues
SELECT * FROM selected_issues WHERE unit_id IS NOT NULL
