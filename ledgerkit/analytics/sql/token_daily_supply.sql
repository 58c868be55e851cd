WITH days AS (
    SELECT contract_address, block_date, count(*) FILTER (mints) AS mint_count,
        count(*) FILTER (burns) AS burn_count, sum(if(mints, amount, 0::BIGNUM)) AS made,
        sum(if(burns, amount, 0::BIGNUM)) AS destroyed
    FROM (SELECT *, @is_zero_address(from_address) AS mints, @is_zero_address(to_address) AS burns
        FROM transfers)
    WHERE amount IS NOT NULL AND (mints OR burns)
    GROUP BY ALL
)
SELECT contract_address, block_date, mint_count, burn_count, made::VARCHAR AS minted,
    destroyed::VARCHAR AS burned,
    (SELECT sum(made) - sum(destroyed) FROM days earlier
        WHERE earlier.contract_address = d.contract_address AND earlier.block_date <= d.block_date
    )::VARCHAR AS supply_change
FROM days d
