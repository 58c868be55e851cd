WITH inputs AS (
    SELECT abi, item_name, selector, unnest(item -> '$.inputs[*]') AS input,
        generate_subscripts(item -> '$.inputs[*]', 1) - 1 AS position
    FROM abi_entries JOIN function_selectors USING (signature)
    WHERE kind = 'function'
), heads AS (
    SELECT * REPLACE (data[11:] AS data), input ->> 'type' AS param_type,
        regexp_extract_all(data[11:], '.{64}')[position + 1] AS head
    FROM distinct_transactions JOIN inputs ON data[:10] = selector
    WHERE to_address IS NOT NULL
), tails AS (
    SELECT *, data[1 + 2 * @size(head):] AS tail FROM heads
), contents AS (
    SELECT *, if(param_type = 'uint256[]', 64, 2) * @size(length_word) AS digits,
        CASE WHEN length(tail) >= 64 + digits THEN '0x' || tail[65:64 + digits] END AS content
    FROM (SELECT *, CASE WHEN length(tail) >= 64 THEN tail[:64] END AS length_word FROM tails)
)
SELECT block_date, block_number, hash, abi, position, to_address AS contract_address, success,
    item_name AS function_name, input ->> 'name' AS param_name, param_type,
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
