SELECT * FROM (
    SELECT tx_hash, evt_index, unnest(['tx_from', 'tx_to', 'tx_method_id']) AS column_name,
        unnest([tx_from, tx_to, tx_method_id]) AS stored_value,
        unnest([x.from_address, x.to_address, method_id]) AS source_value
    FROM current_transfers JOIN distinct_transactions x USING (tx_hash)
)
WHERE stored_value IS DISTINCT FROM source_value
