SELECT table_name, from_block, to_block, count(second) AS known_blocks,
    min(second) AS from_epoch_second, max(second) AS to_epoch_second
FROM block_ranges LEFT JOIN distinct_blocks ON block_number BETWEEN from_block AND to_block
GROUP BY ALL
