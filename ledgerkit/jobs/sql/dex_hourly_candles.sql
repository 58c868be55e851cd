SELECT pool_address, @utc_hour(block_time) AS hour_start,
    first(price ORDER BY block_number, evt_index) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY block_number, evt_index) AS close_price,
    count(*) AS swap_count, sum(abs(net0)) AS volume0, sum(abs(net1)) AS volume1
FROM (SELECT *, abs(net1) / abs(net0) AS price FROM swaps WHERE net0 != 0 AND net1 != 0)
GROUP BY 1, 2
