SELECT * FROM (
    SELECT tx_hash, evt_index, lower(contract_address) AS contract_address, decimals,
        if(isnan(t.value), NULL, t.value) AS stored_value,
        @unsigned(data[75:138])::VARCHAR::DOUBLE / pow(10, decimals) AS expected_value
    FROM current_transfers t JOIN distinct_transactions x USING (block_number, tx_hash)
    WHERE decimals BETWEEN 0 AND 255 AND method_id = '0xa9059cbb' AND length(data) >= 138
        AND lower(x.to_address) = lower(contract_address)
        AND lower(@address(data[11:74])) = lower(t.to_address)
)
WHERE stored_value IS NULL
    OR abs(stored_value - expected_value) > 1e-6 * greatest(1, expected_value)
