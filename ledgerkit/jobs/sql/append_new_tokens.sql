SELECT contract_address, name, symbol, decimals
FROM (
    SELECT contract_address FROM transfers
    EXCEPT SELECT contract_address FROM registered_tokens WHERE name IS NOT NULL
)
LEFT JOIN answered_tokens USING (contract_address)
