WITH hours AS (
    SELECT unnest(generate_series(min(second) // 3600, max(second) // 3600)) AS hour
    FROM distinct_blocks
)
SELECT to_timestamp(hour * 3600) AS hour_start, count(block_number) AS block_count,
    min(block_number) AS first_block, max(block_number) AS last_block,
    max(max(block_number)) OVER (ORDER BY hour) AS head_block
FROM hours LEFT JOIN distinct_blocks ON hour = second // 3600
GROUP BY hour
