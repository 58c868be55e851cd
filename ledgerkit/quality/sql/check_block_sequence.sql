SELECT block_number + 1 AS gap_from, lead(block_number) OVER chain - 1 AS gap_to,
    gap_to - block_number AS missing_blocks, lead(second) OVER chain - second AS gap_seconds,
    lead(block_date) OVER chain != block_date AS crosses_date
FROM distinct_blocks
WINDOW chain AS (ORDER BY block_number)
QUALIFY missing_blocks > 0
