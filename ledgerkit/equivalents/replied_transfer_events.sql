SELECT b.block_date, l.block_number, contract_address, t.tx IS NOT NULL AS has_transaction,
    CASE WHEN length(data) >= 66 THEN @unsigned(data[3:66])::VARCHAR::DOUBLE END / pow(10, decimals)
        AS value
FROM replied_logs l
JOIN event_hashes USING (topic1)
JOIN block_reply b ON b.block_number = l.block_number
LEFT JOIN replied_transactions t ON t.block_number = l.block_number AND (tx ->> 'hash') = tx_hash
LEFT JOIN described_tokens USING (contract_address)
WHERE signature = 'Transfer(address,address,uint256)' AND topic3 IS NOT NULL AND topic4 IS NULL
