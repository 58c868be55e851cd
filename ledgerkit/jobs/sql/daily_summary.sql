WITH days AS (
    SELECT DATE '1970-01-01' + unnest(range(
        (max(from_epoch_second) + 86399) // 86400, min(to_epoch_second) // 86400))::INT
            AS block_date
    FROM block_covers
    WHERE table_name IN ('alpha.blocks', 'alpha.transactions')
    HAVING count(from_epoch_second) = 2
), mined AS (
    SELECT block_date, count(*) AS blocks, sum(number_logs) AS logs
    FROM distinct_blocks JOIN block_ranges ON block_number BETWEEN from_block AND to_block
    WHERE table_name = 'alpha.blocks'
    GROUP BY ALL
), sent AS (
    SELECT * FROM distinct_transactions
    JOIN block_ranges ON block_number BETWEEN from_block AND to_block
    WHERE table_name = 'alpha.transactions'
)
SELECT block_date, coalesce(blocks, 0) AS block_count, coalesce(logs, 0) AS log_count,
    count(hash) AS tx_count, count(*) FILTER (NOT success) AS failed_count,
    count(DISTINCT from_address) AS sender_count, coalesce(sum(gas_used), 0) AS gas_used,
    coalesce(sum(value) FILTER (success), 0) AS native_value
FROM days LEFT JOIN mined USING (block_date) LEFT JOIN sent USING (block_date)
GROUP BY 1, 2, 3
