WITH counted AS (
    SELECT symbol, decimals, lower(contract_address) AS token,
        count(*) OVER (PARTITION BY symbol, token) AS transfers
    FROM token_transfers
    WHERE symbol IS NOT NULL
)
SELECT symbol, count(DISTINCT token) AS token_count, count(*) AS transfer_count,
    min(decimals) AS min_decimals, max(decimals) AS max_decimals,
    first(token ORDER BY transfers DESC, token) AS leading_token,
    max(transfers) / count(*) AS leading_share
FROM counted
GROUP BY symbol
HAVING token_count > 1
