WITH attempts AS (
    SELECT 'blocks' AS source, block_number, fetched_at FROM node_blocks
    UNION
    SELECT 'receipts', block_number, fetched_at FROM node_receipts
), unanswered AS (
    SELECT unnest(['blocks', 'receipts']) AS source, block_number FROM attempts
    EXCEPT SELECT 'blocks', block_number FROM valid_block_replies
    EXCEPT SELECT 'receipts', block_number FROM valid_receipt_replies
)
SELECT source, block_number, count(fetched_at) AS attempts, max(fetched_at) AS last_attempt,
    count(fetched_at) >= 11 AS exhausted
FROM unanswered LEFT JOIN attempts USING (source, block_number)
GROUP BY ALL
