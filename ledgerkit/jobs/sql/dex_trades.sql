WITH directed AS (
    SELECT *, token0 AS sold_token, net0 AS sold, token1 AS bought_token, -net1 AS bought
    FROM swaps WHERE net0 > 0 AND net1 < 0
    UNION ALL
    SELECT *, token1, net1, token0, -net0 FROM swaps WHERE net1 > 0 AND net0 < 0
)
SELECT d.block_date, block_number, d.block_time, evt_index, tx_hash, abi, pool_address, trader,
    sold_token, sold / pow(10, s.decimals) AS sold_amount,
    bought_token, bought / pow(10, b.decimals) AS bought_amount, from_address AS tx_from
FROM directed d
LEFT JOIN distinct_transactions USING (block_number, tx_hash)
LEFT JOIN registered_tokens s ON s.contract_address = sold_token
LEFT JOIN registered_tokens b ON b.contract_address = bought_token
