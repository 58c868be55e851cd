WITH sides AS (
    SELECT contract_address, to_address AS holder, amount AS got, 0::BIGNUM AS gave FROM transfers
    UNION ALL
    SELECT contract_address, from_address, 0::BIGNUM, amount FROM transfers
), gains AS (
    SELECT contract_address, holder, sum(got) - sum(gave) AS exact
    FROM sides
    WHERE NOT @is_zero_address(holder) AND got IS NOT NULL AND gave IS NOT NULL
    GROUP BY ALL
    HAVING exact > 0
)
SELECT contract_address,
    row_number() OVER (PARTITION BY contract_address ORDER BY exact DESC, holder) AS place,
    holder, exact::VARCHAR AS raw_gain, @double(exact) / pow(10, decimals) AS gain,
    @double(exact) / sum(@double(exact)) OVER (PARTITION BY contract_address) AS share
FROM gains LEFT JOIN registered_tokens USING (contract_address)
QUALIFY place <= 10
