SELECT contract_address, @unsigned(topic4[3:])::VARCHAR AS token_id,
    last(@address(topic3) ORDER BY block_number, log_index) AS owner,
    max(block_number) AS last_block, @is_zero_address(owner) AS burned, count(*) AS transfer_count,
    min(block_number) FILTER (right(topic2, 40) = repeat('0', 40)) AS minted_block
FROM matched_logs
WHERE decoded_table = 'erc721_evt_transfer'
GROUP BY contract_address, topic4
