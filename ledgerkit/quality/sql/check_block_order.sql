SELECT *, lag(block_number) OVER chain AS previous_block,
    lag(block_date) OVER chain AS previous_date
FROM (SELECT DISTINCT block_number, block_date FROM token_transfers)
WINDOW chain AS (ORDER BY block_number, block_date)
QUALIFY block_date < previous_date
