SELECT block_date, block_number, block_time, contract_address, tx_hash, evt_index, decoded_table,
    abi, map(list(param_name), list(value)) AS given
FROM event_values
GROUP BY ALL
