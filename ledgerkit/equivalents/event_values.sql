WITH inputs AS (
    SELECT abi, item_name, unnest(inputs) AS input, generate_subscripts(inputs, 1) - 1 AS position
    FROM abi_events
), parameters AS (
    SELECT abi, item_name, position, input ->> 'name' AS param_name, input ->> 'type' AS param_type,
        coalesce((input ->> 'indexed') = 'true', false) AS indexed,
        row_number() OVER (PARTITION BY abi, item_name, indexed ORDER BY position) AS nth
    FROM inputs
), heads AS (
    SELECT *, CASE WHEN indexed THEN [topic2, topic3, topic4][nth][3:] ELSE word[nth] END AS head
    FROM matched_logs JOIN parameters USING (abi, item_name)
), tails AS (
    SELECT *, data[3 + 2 * @size(head):] AS tail FROM heads
), contents AS (
    SELECT *, if(param_type = 'uint256[]', 64, 2) * @size(length_word) AS digits,
        CASE WHEN length(tail) >= 64 + digits THEN '0x' || tail[65:64 + digits] END AS content
    FROM (SELECT *, CASE WHEN length(tail) >= 64 THEN tail[:64] END AS length_word FROM tails)
)
SELECT block_date, block_number, block_time, contract_address, tx_hash, evt_index, decoded_table,
    abi, item_name AS event_name, position, param_name, param_type,
    CASE
        WHEN param_type = 'address' THEN @address(head)
        WHEN param_type = 'bool' THEN (ltrim(head, '0') != '')::VARCHAR
        WHEN param_type = 'bytes32' THEN '0x' || head
        WHEN param_type = 'bytes' THEN content
        WHEN param_type = 'string' THEN try(decode(unhex(content[3:])))
        WHEN param_type = 'uint256[]'
            THEN '[' || array_to_string([@unsigned(item) FOR item IN @words(content)], ',') || ']'
        WHEN param_type LIKE 'uint%' THEN @unsigned(head)::VARCHAR
        WHEN param_type LIKE 'int%' THEN @signed(head)::VARCHAR
    END AS value
FROM contents
