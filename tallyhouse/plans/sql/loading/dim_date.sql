-- uses: months
SELECT date_key, period, month_start, year, quarter(month_start) AS quarter,
       month(month_start) AS month_number, monthname(month_start) AS month_name,
       'FY' || year AS fiscal_year,
       (SELECT count(DISTINCT transaction_id) FROM erp_transactions e WHERE e.period = m.period)
           AS posting_count
FROM months m
