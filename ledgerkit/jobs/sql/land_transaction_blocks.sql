SELECT block_date, block_number, block_time, payload AS transactions,
    json_array_length(doc, '$.transactions') AS number_tx
FROM block_reply
