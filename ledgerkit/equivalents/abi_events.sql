SELECT abi, item_name, lower(abi || '_evt_' || item_name) AS decoded_table, topic1,
    item -> '$.inputs[*]' AS inputs,
    1 + len([flag FOR flag IN (item ->> '$.inputs[*].indexed') IF flag = 'true']) AS topic_count
FROM abi_entries JOIN event_hashes USING (signature)
WHERE kind = 'event'
