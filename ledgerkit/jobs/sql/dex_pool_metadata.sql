SELECT pool_address, abi, min(block_number) AS first_block,
    token0, a.symbol AS symbol0, a.decimals AS decimals0,
    token1, b.symbol AS symbol1, b.decimals AS decimals1
FROM swaps
LEFT JOIN described_tokens a ON a.contract_address = token0
LEFT JOIN described_tokens b ON b.contract_address = token1
GROUP BY ALL
