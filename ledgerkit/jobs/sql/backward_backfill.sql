SELECT block_date, block_number, count(*) AS tx_count,
    count(*) FILTER (NOT success) AS failed_count,
    sum(gas_used) AS gas_used, (to_block - block_number) // 300 + 1 AS window_no,
    ceil(window_no / ceil(ceil((to_block - from_block + 1) / 300) / 5))::INT AS iteration
FROM distinct_transactions JOIN block_ranges ON block_number BETWEEN from_block AND to_block
WHERE table_name = 'alpha.transactions'
GROUP BY block_date, block_number, from_block, to_block
