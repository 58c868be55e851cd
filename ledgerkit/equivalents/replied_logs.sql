SELECT block_number, fetched_at, log ->> 'blockHash' AS block_hash,
    lower(log ->> 'address') AS contract_address,
    log ->> '$.topics[0]' AS topic1, log ->> '$.topics[1]' AS topic2,
    log ->> '$.topics[2]' AS topic3, log ->> '$.topics[3]' AS topic4,
    log ->> 'data' AS data, log ->> 'transactionHash' AS tx_hash,
    (log ->> 'logIndex')::INT AS log_index, (log ->> 'transactionIndex')::INT AS tx_index
FROM (SELECT block_number, fetched_at, unnest(doc -> '$[*].logs[*]') AS log FROM receipt_reply)
