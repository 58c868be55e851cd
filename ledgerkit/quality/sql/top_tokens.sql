SELECT row_number() OVER (ORDER BY count(*) DESC, contract_address, symbol, decimals) AS place,
    contract_address, symbol, decimals, count(*) AS transfer_count
FROM token_transfers
WHERE symbol IS NOT NULL AND decimals IS NOT NULL
GROUP BY contract_address, symbol, decimals
QUALIFY place <= 10
