SELECT *, to_timestamp((doc ->> 'timestamp')::BIGINT) AS block_time,
    @utc_date(block_time) AS block_date
FROM valid_block_replies
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY block_number)
