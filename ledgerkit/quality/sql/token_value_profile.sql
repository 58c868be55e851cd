SELECT lower(contract_address) AS contract_address, count(*) AS row_count,
    count(*) - count(usable) AS unusable_count, count(*) FILTER (value = 0) AS zero_count,
    count(*) FILTER (decimals > 30) AS high_decimals_count,
    min(usable) AS min_value, median(usable) AS median_value, max(usable) AS max_value
FROM (SELECT *, CASE WHEN @is_usable(value) THEN value END AS usable FROM token_transfers)
GROUP BY 1
