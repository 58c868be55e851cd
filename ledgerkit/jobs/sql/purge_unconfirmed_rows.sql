SELECT block_date, count(kept) AS kept_rows, count(*) - count(kept) AS deleted_rows,
    min(kept) AS min_block, max(kept) AS max_block
FROM (
    SELECT block_date, if(table_name IS NULL, NULL, block_number) AS kept
    FROM token_transfers LEFT JOIN block_ranges
        ON table_name = 'alpha_token.erc20_transfer'
            AND block_number BETWEEN from_block AND to_block
)
GROUP BY block_date
