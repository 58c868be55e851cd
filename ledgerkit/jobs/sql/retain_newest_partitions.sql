SELECT block_date, rank() OVER (ORDER BY block_date DESC) <= 7 AS retained,
    count(*) AS rows_before, if(retained, count(*), 0) AS rows_after
FROM evm_logs
GROUP BY block_date
