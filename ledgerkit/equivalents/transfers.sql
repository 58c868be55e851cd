SELECT block_date, block_number, block_time, updated_time, contract_address, tx_hash, evt_index,
    @address(topic2) AS from_address, @address(topic3) AS to_address,
    CASE WHEN length(data) >= 66 THEN @unsigned(data[3:66]) END AS amount
FROM distinct_logs JOIN event_hashes USING (topic1)
WHERE signature = 'Transfer(address,address,uint256)' AND topic_count = 3 AND topic4 IS NULL
