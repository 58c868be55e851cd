SELECT block_date, block_number, pool_address AS pool, count(*) AS swap_count,
    first(token0 ORDER BY abi) AS first_coin
FROM swaps
GROUP BY ALL
