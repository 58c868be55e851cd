SELECT DISTINCT * FROM token_registry
QUALIFY updated_time = max(updated_time) OVER (PARTITION BY contract_address)
