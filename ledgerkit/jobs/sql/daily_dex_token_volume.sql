WITH legs AS (
    SELECT block_date, pool_address, trader, unnest([token0, token1]) AS token_address,
        unnest([net0, net1]) AS net
    FROM swaps
)
SELECT block_date, token_address, symbol, count(*) AS leg_count,
    count(DISTINCT pool_address) AS pool_count, count(DISTINCT trader) AS trader_count,
    sum(abs(net) / pow(10, decimals)) AS volume
FROM legs LEFT JOIN registered_tokens ON contract_address = token_address
WHERE token_address IS NOT NULL
GROUP BY ALL
