WITH stored AS (
    SELECT 'alpha.blocks' AS table_name, block_number FROM evm_blocks
    UNION ALL SELECT 'alpha.transactions', block_number FROM evm_transactions
    UNION ALL SELECT 'alpha.logs', block_number FROM evm_logs
    UNION ALL SELECT 'alpha_token.erc20_transfer', block_number FROM token_transfers
)
SELECT table_name, min(block_number) AS min_block, max(block_number) AS max_block,
    count(*) FILTER (block_number < from_block) AS rows_below,
    count(*) FILTER (block_number BETWEEN from_block AND to_block) AS rows_inside,
    count(*) FILTER (block_number > to_block) AS rows_above
FROM block_ranges LEFT JOIN stored USING (table_name)
WHERE table_name
    IN ('alpha.blocks', 'alpha.transactions', 'alpha.logs', 'alpha_token.erc20_transfer')
GROUP BY table_name
