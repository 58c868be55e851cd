SELECT block_date, contract_address, count(*) AS event_count,
    count(*) FILTER (has_transaction) AS transfer_count, bool_and(has_transaction) AS balanced,
    min(block_number) FILTER (NOT has_transaction) AS first_lost_block,
    sum(value) AS event_value, sum(value) FILTER (has_transaction) AS transfer_value
FROM replied_transfer_events
GROUP BY 1, 2
