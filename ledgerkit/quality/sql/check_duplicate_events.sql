SELECT tx_hash, evt_index, count(*) AS row_count, count(DISTINCT updated_time) AS load_count,
    min(updated_time) AS first_load, max(updated_time) AS last_load,
    count(DISTINCT (block_date, block_number, block_time, contract_address, symbol, decimals,
        from_address, to_address, value, tx_from, tx_to, tx_method_id)) > 1 AS conflicting
FROM token_transfers
GROUP BY ALL
HAVING count(*) > 1
