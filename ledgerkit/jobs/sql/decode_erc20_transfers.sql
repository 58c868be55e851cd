SELECT block_date, block_number, block_time, contract_address, tx_hash, evt_index,
    @address(topic2) AS "from", @address(topic3) AS "to", @unsigned(word[1])::VARCHAR AS value
FROM matched_logs
WHERE decoded_table = 'erc20_evt_transfer'
