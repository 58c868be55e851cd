# Swaps per pool and block, with the pool's first coin: decodes an event and calls a view function.
output_table=${chain_name}_dex.pool_swap_counts
list_input_tables=${chain_name}.logs
pre_decode_tables=dex_pair_evt_swap,dex_pool_evt_swap
register_evm_call=dex_pair,dex_pool
partition_by=block_date
number_index_columns=2

===

-- Amounts are decoded in order, so a swap has all of them if it has the last.
WITH counted AS (
    SELECT block_date, block_number, contract_address AS pool, count(*) AS swap_count,
        min(abi) AS abi
    FROM (
        SELECT block_date, block_number, contract_address, 'dex_pair' AS abi
        FROM dex_pair_evt_swap WHERE amount1Out IS NOT NULL
        UNION ALL
        SELECT block_date, block_number, contract_address, 'dex_pool'
        FROM dex_pool_evt_swap WHERE amount1 IS NOT NULL
    )
    GROUP BY ALL
)
SELECT * EXCEPT (abi),
    if(abi = 'dex_pair', dex_pair(pool || ' coins 0'), dex_pool(pool || ' coins 0')) AS first_coin
FROM counted
