WITH days AS (
    SELECT block_date, count(*) AS all_rows, count(DISTINCT block_number) AS blocks,
        min(block_number) AS min_block, max(block_number) AS max_block,
        min_block > lag(min_block) OVER dates AND max_block > lag(max_block) OVER dates AS rising
    FROM token_transfers
    GROUP BY block_date
    WINDOW dates AS (ORDER BY block_date)
), calendar AS (
    SELECT unnest(generate_series(min(block_date), max(block_date), INTERVAL 1 DAY))::DATE
        AS block_date
    FROM days
)
SELECT block_date, coalesce(all_rows, 0) AS row_count, coalesce(blocks, 0) AS block_count,
    min_block, max_block, all_rows IS NULL AS missing, rising
FROM calendar LEFT JOIN days USING (block_date)
