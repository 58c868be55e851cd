SELECT coalesce(topic1, 'none') AS event_hash, topic_count,
    (SELECT min(decoded_table) FROM abi_events e
        WHERE e.topic1 = l.topic1 AND e.topic_count = l.topic_count) AS decoded_table,
    count(*) AS log_count, count(DISTINCT contract_address) AS contract_count,
    min(block_number) AS first_block, max(block_number) AS last_block
FROM distinct_logs l
GROUP BY topic1, topic_count
