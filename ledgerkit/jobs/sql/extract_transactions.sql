WITH receipts AS (
    SELECT block_number, unnest(doc -> '$[*]') AS receipt FROM receipt_reply
)
SELECT block_date, t.block_number, block_time, tx ->> 'hash' AS hash,
    tx ->> 'accessList' AS access_list, block_hash,
    nullif(regexp_extract(tx ->> 'input', '^.{10}'), '') AS method_id, tx ->> 'input' AS data,
    lower(tx ->> 'from') AS from_address, @quantity(tx ->> 'gas') AS gas_limit,
    @quantity(tx ->> 'gasPrice') AS gas_price, @quantity(receipt ->> 'gasUsed') AS gas_used,
    @quantity(tx ->> 'transactionIndex') AS tx_index,
    @quantity(tx ->> 'maxFeePerGas') AS max_fee_per_gas,
    @quantity(tx ->> 'maxPriorityFeePerGas') AS max_priority_fee_per_gas,
    @quantity(tx ->> 'nonce') AS nonce,
    CASE WHEN gas_price < max_fee_per_gas THEN max_priority_fee_per_gas END AS priority_fee_per_gas,
    (receipt ->> 'status') = '0x1' AS success, lower(tx ->> 'to') AS to_address,
    tx ->> 'type' AS tx_type,
    regexp_replace(lpad(@quantity(tx ->> 'value')::VARCHAR, 38, '0'), '(.{18})$', '.\1')
        ::DECIMAL(38, 18) AS value
FROM replied_transactions t
JOIN receipts r ON r.block_number = t.block_number
    AND (receipt ->> 'transactionHash') = (tx ->> 'hash')
