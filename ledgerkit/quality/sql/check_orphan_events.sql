SELECT t.block_date, count(*) AS event_count, count(hash) AS matched_count,
    count(*) - count(hash) AS orphan_count,
    count(DISTINCT tx_hash) FILTER (hash IS NULL) AS missing_transactions,
    min(block_number) FILTER (hash IS NULL) AS first_orphan_block
FROM transfers t LEFT JOIN distinct_transactions USING (block_number, tx_hash)
WHERE 2 = (
    SELECT count(*) FROM block_ranges
    WHERE table_name IN ('alpha.logs', 'alpha.transactions')
        AND block_number BETWEEN from_block AND to_block
)
GROUP BY ALL
