SELECT row_number() OVER (ORDER BY count(*) DESC, tx_method_id NULLS LAST) AS place, tx_method_id,
    count(*) AS transfer_count, count(*) / sum(count(*)) OVER () AS share
FROM token_transfers
GROUP BY tx_method_id
QUALIFY place <= 10
