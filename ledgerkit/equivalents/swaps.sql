WITH netted AS (
    SELECT * EXCLUDE (given), given['trader'] AS trader,
        coalesce(given['amount0']::BIGNUM,
            given['amount0In']::BIGNUM - given['amount0Out']::BIGNUM) AS exact0,
        coalesce(given['amount1']::BIGNUM,
            given['amount1In']::BIGNUM - given['amount1Out']::BIGNUM) AS exact1
    FROM decoded_events
    WHERE decoded_table IN ('dex_pair_evt_swap', 'dex_pool_evt_swap')
), coins AS (
    SELECT contract_address, abi,
        max(value) FILTER (call_text = 'coins 0') AS token0,
        max(value) FILTER (call_text = 'coins 1') AS token1
    FROM call_answers
    GROUP BY ALL
)
SELECT * EXCLUDE (contract_address), contract_address AS pool_address,
    @double(exact0) AS net0, @double(exact1) AS net1
FROM netted LEFT JOIN coins USING (contract_address, abi)
WHERE exact0 IS NOT NULL AND exact1 IS NOT NULL
