WITH counts AS (
    SELECT count(*) AS rows_checked,
        count(*) FILTER (block_number IS NULL OR tx_hash IS NULL) AS null_key,
        count(*) FILTER (from_address IS NULL OR to_address IS NULL) AS null_party,
        count(*) FILTER (isnan(value) OR value IS NULL AND decimals IS NOT NULL) AS bad_value,
        count(*) FILTER (value < 0) AS negative_value,
        count(*) FILTER (block_date != @utc_date(block_time)) AS date_mismatch,
        count(*) FILTER (NOT @is_address(contract_address)) AS bad_contract_address,
        count(*) FILTER (NOT @is_address(tx_from) OR NOT @is_address(tx_to)) AS bad_tx_address,
        count(*) - count(DISTINCT (tx_hash, evt_index)) AS duplicate_event,
        count(*) FILTER (symbol IS NULL OR decimals IS NULL) AS missing_metadata,
        count(*) FILTER (from_address = to_address) AS self_transfer,
        count(*) FILTER (tx_to != contract_address) AS indirect_call,
        count(*) FILTER (value = 0) AS zero_value
    FROM token_transfers
)
SELECT check_name, rows_checked, violations,
    CASE
        WHEN violations = 0 THEN 'pass'
        WHEN check_name IN ('missing_metadata', 'self_transfer', 'indirect_call', 'zero_value')
            THEN 'warn'
        ELSE 'fail'
    END AS status
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE violations)
