SELECT block_date, block_number, block_time, contract_address, tx_hash, evt_index,
    decoded_table AS source_table, given['trader'] AS trader, given['recipient'] AS recipient,
    given['amount0In'] AS amount0In, given['amount1In'] AS amount1In,
    given['amount0Out'] AS amount0Out, given['amount1Out'] AS amount1Out,
    given['amount0'] AS amount0, given['amount1'] AS amount1,
    given['liquidity'] AS liquidity, given['tick'] AS tick
FROM decoded_events
WHERE decoded_table IN ('dex_pair_evt_swap', 'dex_pool_evt_swap')
