SELECT block_date, block_number, block_time, contract_address, tx_hash, evt_index,
    given['labelHash'] AS labelHash, given['owner'] AS owner, given['label'] AS label,
    given['renewal']::BOOLEAN AS renewal, given['expiresAt'] AS expiresAt, given['memo'] AS memo
FROM decoded_events
WHERE decoded_table = 'name_book_evt_nameclaimed'
