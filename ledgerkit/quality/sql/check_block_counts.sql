WITH stored AS (
    SELECT 'alpha.transactions' AS table_name, block_number, count(*) AS all_rows,
        count(DISTINCT hash) AS unique_rows
    FROM evm_transactions GROUP BY block_number
    UNION ALL
    SELECT 'alpha.logs', block_number, count(*), count(DISTINCT log_index)
    FROM evm_logs GROUP BY block_number
), announced AS (
    SELECT unnest(['alpha.transactions', 'alpha.logs']) AS table_name, block_number,
        unnest([number_tx, number_logs]) AS declared
    FROM distinct_blocks
)
SELECT table_name, block_number, declared, coalesce(all_rows, 0) AS stored_rows,
    coalesce(unique_rows, 0) AS distinct_rows,
    CASE
        WHEN declared IS NULL THEN 'no_block'
        WHEN distinct_rows < declared THEN 'missing'
        WHEN distinct_rows > declared THEN 'extra'
        WHEN stored_rows > distinct_rows THEN 'repeated'
    END AS problem
FROM stored FULL JOIN announced USING (table_name, block_number)
JOIN block_ranges USING (table_name)
WHERE block_number BETWEEN from_block AND to_block AND problem IS NOT NULL
