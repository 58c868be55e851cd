WITH marked AS (
    SELECT * EXCLUDE (low, high),
        block_number BETWEEN low + (high - low) // 3 AND high - (high - low) // 3 AS is_repaired
    FROM (SELECT *, min(block_number) OVER () AS low, max(block_number) OVER () AS high
        FROM token_transfers)
), newest AS (
    SELECT DISTINCT * EXCLUDE (is_repaired) FROM marked WHERE is_repaired
    QUALIFY updated_time = max(updated_time) OVER (PARTITION BY tx_hash, evt_index)
)
SELECT * EXCLUDE (is_repaired) FROM marked WHERE NOT is_repaired
UNION ALL
SELECT n.* REPLACE (@utc_date(n.block_time) AS block_date, x.from_address AS tx_from,
    x.to_address AS tx_to, x.method_id AS tx_method_id)
FROM newest n JOIN distinct_transactions x USING (block_number, tx_hash)
