SELECT 'alpha.logs_dev' AS table_name, least(count(*), 10000) AS row_count,
    (SELECT count(*) FROM (DESCRIBE evm_logs)) AS column_count, 0 AS foreign_rows
FROM evm_logs
