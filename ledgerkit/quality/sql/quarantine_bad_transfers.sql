SELECT tx_hash, evt_index, block_number, concat_ws(',',
    CASE WHEN list_bool_or([NOT @is_address(party)
        FOR party IN [contract_address, from_address, to_address, tx_from, tx_to]])
            THEN 'bad_address' END,
    CASE WHEN coalesce(NOT @is_usable(value), decimals IS NOT NULL) THEN 'bad_value' END,
    CASE WHEN block_date != @utc_date(block_time) THEN 'date_mismatch' END,
    CASE WHEN from_address IS NULL OR to_address IS NULL THEN 'null_party' END) AS reasons
FROM current_transfers
WHERE reasons != ''
