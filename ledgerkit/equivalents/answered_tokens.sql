SELECT contract_address,
    max(value) FILTER (call_text = 'name') AS name,
    max(value) FILTER (call_text = 'symbol') AS symbol,
    try_cast(max(value) FILTER (call_text = 'decimals') AS INT) AS decimals
FROM call_answers
WHERE abi = 'erc20'
GROUP BY ALL
