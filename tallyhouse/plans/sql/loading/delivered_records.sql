-- Every delivered record with its fields and outcome. A layout has one letter per column:
-- text, date, money, probability or integer.
SELECT file_id, line_no, extract_name, fields,
       CASE WHEN layout IS NULL THEN 'unknown_extract'
            WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                 OR len(fields) <> len(layout) THEN 'malformed'
            WHEN list_bool_or(list_transform(fields, lambda f, i: f IS NOT NULL AND NOT CASE layout[i]
                WHEN 'd' THEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              AND f >= '0001' AND try_cast(f AS DATE) IS NOT NULL
                WHEN 'm' THEN regexp_full_match(f, '-?0*[0-9]{1,16}(\.[0-9]{1,2})?')
                WHEN 'p' THEN regexp_full_match(f, '-?0*[0-9]{1,2}(\.[0-9]{1,4})?')
                WHEN 'i' THEN regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS INTEGER) IS NOT NULL
                ELSE true END)) THEN 'bad_value'
            WHEN fields[1] IS NULL THEN 'missing_key'
            ELSE 'loaded' END AS outcome
FROM (
    SELECT *, list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
           ) AS fields
    FROM extract_lines
    WHERE line_no > 1
)
LEFT JOIN (
    VALUES ('erp_transactions', 'tdtttttttm'), ('epm_plan', 'tttttmt'), ('crm_customers', 'ttttttddt'),
           ('crm_opportunities', 'ttddtmptt'), ('operational_kpis', 'ttttiiimi')
) layouts(extract_name, layout) USING (extract_name)
