-- uses: delivered_records
SELECT file_id, line_no, outcome, f[1] AS transaction_id, f[2]::DATE AS transaction_date,
       f[3] AS period, f[4] AS account, f[5] AS account_category, f[6] AS department,
       f[7] AS customer_id, f[8] AS product_id, f[9] AS vendor, f[10]::DECIMAL(18, 2) AS amount
FROM (SELECT *, CASE outcome WHEN 'loaded' THEN fields END AS f FROM delivered_records)
WHERE extract_name = 'erp_transactions'
