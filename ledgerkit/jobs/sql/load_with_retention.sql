WITH loaded AS (
    SELECT block_date, from_block, to_block, count(*) AS loaded_rows, min(block_number) AS lowest,
        row_number() OVER (ORDER BY block_date DESC) <= 7 AS kept
    FROM distinct_transactions JOIN block_ranges ON block_number BETWEEN from_block AND to_block
    WHERE table_name = 'alpha.transactions'
    GROUP BY 1, 2, 3
), ranged AS (
    SELECT *, if(bool_and(kept) OVER (), from_block, min(lowest) FILTER (kept) OVER ()) AS start
    FROM loaded
)
SELECT block_date, loaded_rows, if(kept, loaded_rows, 0) AS stored_rows,
    if(kept AND (
        SELECT min(second) <= epoch(r.block_date) AND max(second) >= epoch(r.block_date + 1)
        FROM distinct_blocks WHERE block_number BETWEEN r.start AND r.to_block
    ), loaded_rows, NULL) AS tx_count,
    start AS from_block
FROM ranged r
