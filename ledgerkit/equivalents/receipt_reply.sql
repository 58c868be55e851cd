SELECT * FROM valid_receipt_replies
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY block_number)
