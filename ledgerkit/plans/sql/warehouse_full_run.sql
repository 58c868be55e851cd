SELECT block_date, l.block_number, block_time, contract_address, symbol, decimals, tx_hash,
    log_index AS evt_index, lower(@address(topic2)) AS from_address,
    lower(@address(topic3)) AS to_address,
    CASE WHEN length(data) >= 66 THEN @unsigned(data[3:66])::VARCHAR::DOUBLE END / pow(10, decimals)
        AS value,
    lower(tx ->> 'from') AS tx_from, lower(tx ->> 'to') AS tx_to,
    nullif(regexp_extract(tx ->> 'input', '^.{10}'), '') AS tx_method_id
FROM replied_logs l
JOIN event_hashes USING (topic1)
JOIN replied_transactions t ON t.block_number = l.block_number AND (tx ->> 'hash') = tx_hash
LEFT JOIN described_tokens USING (contract_address)
WHERE signature = 'Transfer(address,address,uint256)' AND topic3 IS NOT NULL AND topic4 IS NULL
