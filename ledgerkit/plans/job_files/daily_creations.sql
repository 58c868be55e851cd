# Contracts created per day: a time table, so a day is written only once it is complete.
output_table=${chain_name}.daily_creations
list_input_tables=${chain_name}.transactions
frequent_type=day
max_num_files=50

===

SELECT block_date, count(DISTINCT hash) AS creations
FROM ${chain_name}.transactions
WHERE to_address IS NULL AND success AND block_date BETWEEN '${from_date}' AND '${to_date}'
GROUP BY block_date
