SELECT @utc_hour(block_time) AS hour_start, tx_type, count(*) AS tx_count,
    count(*) FILTER (NOT success) AS failed_count,
    count(*) FILTER (to_address IS NULL) AS creation_count, sum(t.gas_used) AS gas_used,
    regexp_replace(lpad(sum(fee)::VARCHAR, 38, '0'), '(.{18})$', '.\1')::DECIMAL(38, 18)
        AS fee_paid,
    min(gas_price) AS min_gas_price, max(gas_price) AS max_gas_price,
    sum(fee)::DOUBLE / nullif(sum(t.gas_used), 0) AS mean_gas_price
FROM (SELECT *, gas_used::HUGEINT * gas_price::HUGEINT AS fee FROM distinct_transactions) t
GROUP BY 1, 2
