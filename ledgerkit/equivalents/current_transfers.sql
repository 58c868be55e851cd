SELECT DISTINCT * FROM token_transfers
QUALIFY updated_time = max(updated_time) OVER (PARTITION BY tx_hash, evt_index)
