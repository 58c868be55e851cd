SELECT block_date, count(*) AS row_count, count(DISTINCT block_number) AS block_count,
    min(block_number) AS min_block, max(block_number) AS max_block
FROM evm_logs JOIN block_ranges ON block_number BETWEEN from_block AND to_block
WHERE table_name = 'alpha.logs'
GROUP BY block_date
