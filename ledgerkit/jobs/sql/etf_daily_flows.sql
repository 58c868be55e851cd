WITH usable AS (
    SELECT * FROM current_transfers WHERE @is_usable(value)
), flows AS (
    SELECT etf_ticker, contract_address, block_time, value, NOT inverse_values AS is_inflow
    FROM usable JOIN fund_wallets ON address = lower(to_address) AND track_inflow
    UNION ALL
    SELECT etf_ticker, contract_address, block_time, value, inverse_values
    FROM usable JOIN fund_wallets ON address = lower(from_address) AND track_outflow
), days AS (
    SELECT etf_ticker, lower(contract_address) AS contract_address,
        @utc_date(block_time) AS block_date, count(*) AS flow_count,
        coalesce(sum(value) FILTER (is_inflow), 0) AS inflow,
        coalesce(sum(value) FILTER (NOT is_inflow), 0) AS outflow, inflow - outflow AS net_flow
    FROM flows
    GROUP BY 1, 2, 3
)
SELECT *, sum(net_flow) OVER (PARTITION BY etf_ticker, contract_address ORDER BY block_date)
    AS running_net_flow
FROM days
