WITH minutes AS (
    SELECT unnest(range(min(second) // 60, max(second) // 60)) AS minute FROM distinct_blocks
), counted AS (
    SELECT minute, count(block_number) AS block_count, coalesce(sum(number_tx), 0) AS tx_count,
        coalesce(sum(number_logs), 0) AS log_count
    FROM minutes LEFT JOIN distinct_blocks ON minute = second // 60
    GROUP BY minute
)
SELECT to_timestamp(minute * 60) AS minute_start, block_count, tx_count, log_count,
    sum(tx_count) OVER (ORDER BY minute ROWS 59 PRECEDING) AS tx_last_hour
FROM counted
QUALIFY minute * 60 >= (SELECT min(second) FROM distinct_blocks)
