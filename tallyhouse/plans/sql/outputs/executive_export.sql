-- uses: mart_sizes
SELECT name AS output_name, unnest(['csv', 'parquet']) AS file_format, row_count FROM mart_sizes
