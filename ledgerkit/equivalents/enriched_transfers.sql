SELECT t.block_date, block_number, t.block_time, t.updated_time, contract_address, symbol, decimals,
    tx_hash, evt_index, t.from_address, t.to_address, @double(amount) / pow(10, decimals) AS value,
    x.from_address AS tx_from, x.to_address AS tx_to, method_id AS tx_method_id
FROM transfers t
JOIN distinct_transactions x USING (block_number, tx_hash)
LEFT JOIN registered_tokens USING (contract_address)
