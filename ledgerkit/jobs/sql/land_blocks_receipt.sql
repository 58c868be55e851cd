SELECT block_date, block_number, block_time, r.payload AS block_receipt,
    json_array_length(r.doc) AS number_tx, len(r.doc -> '$[*].logs[*]') AS number_logs
FROM receipt_reply r JOIN block_reply USING (block_number)
