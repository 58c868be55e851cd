WITH sides AS (
    SELECT contract_address, block_number, to_address AS holder, amount AS got, 0::BIGNUM AS gave
    FROM transfers WHERE amount IS NOT NULL
    UNION ALL
    SELECT contract_address, block_number, from_address, 0::BIGNUM, amount
    FROM transfers WHERE amount IS NOT NULL
)
SELECT contract_address, holder, sum(got)::VARCHAR AS received, sum(gave)::VARCHAR AS sent,
    (sum(got) - sum(gave))::VARCHAR AS net_change, max(block_number) AS last_block
FROM sides
WHERE NOT @is_zero_address(holder)
GROUP BY ALL
