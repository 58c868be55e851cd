WITH quote AS (
    SELECT contract_address FROM transfers GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), prices AS (
    SELECT block_number AS price_block, [block_number, evt_index] AS place,
        unnest([token0, token1]) AS token, unnest([token1, token0]) AS paid_in,
        unnest([abs(net1 / net0), abs(net0 / net1)]) AS price
    FROM swaps
    WHERE net0 != 0 AND net1 != 0 AND token0 != token1
)
SELECT block_number, evt_index, contract_address, price_block,
    @double(amount) * if(contract_address = (FROM quote), 1, price) AS quote_value
FROM transfers
ASOF LEFT JOIN (FROM prices WHERE paid_in = (FROM quote))
    ON token = contract_address AND place < [block_number, evt_index]
WHERE amount IS NOT NULL
