WITH days AS (
    SELECT DATE '1970-01-01' + unnest(range(
        (max(from_epoch_second) + 86399) // 86400, min(to_epoch_second) // 86400))::INT
            AS block_date
    FROM block_covers
    WHERE table_name IN ('alpha.blocks', 'alpha.logs')
    HAVING count(from_epoch_second) = 2
), committed AS (
    SELECT block_date, contract_address,
        min(block_date) OVER (PARTITION BY contract_address) AS first_date
    FROM transfers JOIN block_ranges ON block_number BETWEEN from_block AND to_block
    WHERE table_name = 'alpha.logs'
)
SELECT block_date, count(contract_address) AS transfer_count,
    count(DISTINCT contract_address) AS active_contracts,
    count(DISTINCT contract_address) FILTER (first_date = block_date) AS new_contracts
FROM days LEFT JOIN committed USING (block_date)
GROUP BY block_date
