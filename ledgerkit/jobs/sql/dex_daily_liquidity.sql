WITH updates AS (
    SELECT contract_address AS pool_address, block_date, block_number, evt_index,
        given['reserve0'] AS reserve0, given['reserve1'] AS reserve1
    FROM decoded_events
    WHERE decoded_table = 'dex_pair_evt_reserves' AND reserve0 IS NOT NULL AND reserve1 IS NOT NULL
), days AS (
    SELECT pool_address, unnest(generate_series(
        min(block_date), (SELECT max(block_date) FROM evm_logs), INTERVAL 1 DAY))::DATE AS day
    FROM updates GROUP BY 1
), held AS (
    SELECT day, pool_address, count(*) FILTER (block_date = day) AS update_count,
        last(u ORDER BY block_number, evt_index) AS latest
    FROM days JOIN updates u USING (pool_address)
    WHERE block_date <= day
    GROUP BY 1, 2
), coins AS (
    SELECT a.contract_address AS pool, call_text, value AS token, decimals
    FROM call_answers a LEFT JOIN registered_tokens t ON t.contract_address = value
    WHERE abi = 'dex_pair'
)
SELECT day AS block_date, pool_address, update_count, latest.block_number AS as_of_block,
    a.token AS token0, latest.reserve0 AS reserve0,
    latest.reserve0::DOUBLE / pow(10, a.decimals) AS amount0,
    b.token AS token1, latest.reserve1 AS reserve1,
    latest.reserve1::DOUBLE / pow(10, b.decimals) AS amount1
FROM held
LEFT JOIN coins a ON a.pool = pool_address AND a.call_text = 'coins 0'
LEFT JOIN coins b ON b.pool = pool_address AND b.call_text = 'coins 1'
