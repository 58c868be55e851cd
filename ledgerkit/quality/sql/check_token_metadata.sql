SELECT contract_address, r.updated_time IS NOT NULL AS registered, r.symbol AS registry_symbol,
    r.decimals AS registry_decimals, count(*) AS row_count,
    count(*) FILTER (t.symbol IS DISTINCT FROM r.symbol) AS symbol_mismatches,
    count(*) FILTER (t.decimals IS DISTINCT FROM r.decimals) AS decimals_mismatches
FROM token_transfers t LEFT JOIN registered_tokens r USING (contract_address)
GROUP BY ALL
HAVING symbol_mismatches > 0 OR decimals_mismatches > 0
