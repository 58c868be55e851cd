SELECT block_date, block_number, block_time, doc ->> 'hash' AS block_hash,
    unnest(doc -> '$.transactions[*]') AS tx
FROM block_reply
