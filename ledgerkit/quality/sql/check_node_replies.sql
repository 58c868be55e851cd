WITH compared AS (
    SELECT b.block_number, b.doc ->> 'hash' AS block_hash,
        coalesce((b.doc ->> 'parentHash') != (p.doc ->> 'hash'), false) AS parent_mismatch,
        b.doc ->> '$.transactions[*].hash' AS sent, r.doc ->> '$[*].transactionHash' AS receipted,
        r.doc ->> '$[*].blockHash' AS claimed
    FROM block_reply b
    LEFT JOIN block_reply p ON p.block_number = b.block_number - 1
    LEFT JOIN receipt_reply r ON r.block_number = b.block_number
)
SELECT block_number, block_hash, parent_mismatch,
    coalesce(len([h FOR h IN claimed IF h != block_hash]), 0) AS foreign_receipts,
    len([h FOR h IN sent IF NOT list_contains(receipted, h)]) AS missing_receipts,
    coalesce(len([h FOR h IN receipted IF NOT list_contains(sent, h)]), 0) AS extra_receipts
FROM compared
WHERE parent_mismatch OR greatest(foreign_receipts, missing_receipts, extra_receipts) > 0
