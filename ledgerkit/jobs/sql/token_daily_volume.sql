WITH days AS (
    SELECT lower(contract_address) AS contract_address, @utc_date(block_time) AS block_date,
        count(*) AS transfer_count, count(DISTINCT lower(from_address)) AS sender_count,
        count(DISTINCT lower(to_address)) AS receiver_count,
        sum(value) FILTER (@is_usable(value)) AS volume
    FROM current_transfers
    GROUP BY 1, 2
)
SELECT *, (
    SELECT sum(volume) FROM days week
    WHERE week.contract_address = d.contract_address
        AND d.block_date - week.block_date BETWEEN 0 AND 6
) AS volume_7d
FROM days d
