SELECT 'block' AS kind, row_number() OVER (ORDER BY count(*) DESC, block_number) AS place,
    block_number::VARCHAR AS item, count(*) AS transfer_count,
    count(DISTINCT contract_address) AS token_count
FROM token_transfers GROUP BY block_number QUALIFY place <= 10
UNION ALL
SELECT 'transaction', row_number() OVER (ORDER BY count(*) DESC, tx_hash) AS place, tx_hash,
    count(*), count(DISTINCT contract_address)
FROM token_transfers GROUP BY tx_hash HAVING count(*) > 1 QUALIFY place <= 10
