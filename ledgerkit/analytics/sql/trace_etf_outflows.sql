WITH RECURSIVE moves AS (
    SELECT contract_address, from_address, to_address, [block_number, evt_index] AS place
    FROM transfers
    WHERE amount > 0 AND NOT @is_zero_address(to_address)
), trails (contract_address, address, place, hops) AS (
    SELECT contract_address, to_address, place, 1
    FROM moves JOIN fund_wallets ON address = from_address
    UNION
    SELECT contract_address, to_address, m.place, hops + 1
    FROM trails t JOIN moves m USING (contract_address)
    WHERE from_address = address AND m.place > t.place AND hops < 4
)
SELECT contract_address, address, min(hops) AS hops, min(place[1]) AS first_block
FROM trails ANTI JOIN fund_wallets USING (address)
GROUP BY ALL
