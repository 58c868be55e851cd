SELECT block_date, block_time, l.* EXCLUDE (fetched_at)
FROM replied_logs l JOIN block_reply USING (block_number)
