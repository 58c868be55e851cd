SELECT contract_address,
    if(r.name IS NULL, a.symbol, r.symbol) AS symbol,
    if(r.name IS NULL, a.decimals, r.decimals) AS decimals
FROM registered_tokens r FULL JOIN answered_tokens a USING (contract_address)
