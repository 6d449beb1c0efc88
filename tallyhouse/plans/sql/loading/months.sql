-- The reporting calendar.
SELECT strftime(first_day, '%Y-%m') AS period, first_day::DATE AS month_start,
       year(first_day)::INTEGER AS year, strftime(first_day, '%Y%m')::INTEGER AS date_key
FROM generate_series(DATE '2023-08-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(first_day)
