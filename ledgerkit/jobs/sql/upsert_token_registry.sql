SELECT contract_address, name, symbol, decimals, 'kept' AS action
FROM registered_tokens
WHERE name IS NOT NULL
UNION ALL
SELECT contract_address, a.name, coalesce(a.symbol, r.symbol), coalesce(a.decimals, r.decimals),
    'retried'
FROM registered_tokens r LEFT JOIN answered_tokens a USING (contract_address)
WHERE r.name IS NULL
UNION ALL
SELECT contract_address, name, symbol, decimals, 'inserted'
FROM (SELECT contract_address FROM transfers EXCEPT SELECT contract_address FROM token_registry)
LEFT JOIN answered_tokens USING (contract_address)
