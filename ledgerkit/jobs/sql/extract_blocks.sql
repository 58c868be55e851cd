SELECT block_date, block_number, block_time,
    json_array_length(b.doc, '$.transactions') AS number_tx,
    len(r.doc -> '$[*].logs[*]') AS number_logs
FROM block_reply b JOIN receipt_reply r USING (block_number)
