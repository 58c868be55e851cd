WITH latest AS (
    SELECT contract_address, abi, call_text, split_part(call_text, ' ', 1) AS function_name,
        arg_max(result_hex, called_at) FILTER (result_hex IS NOT NULL) AS result
    FROM contract_calls
    GROUP BY ALL
), functions AS (
    SELECT abi, item_name AS function_name, item ->> '$.outputs[0].type' AS return_type
    FROM abi_entries
    WHERE kind = 'function'
), tails AS (
    SELECT *, @words(result)[1] AS head, result[3 + 2 * @size(head):] AS tail,
        CASE WHEN length(tail) >= 64 THEN tail[:64] END AS length_word
    FROM latest LEFT JOIN functions USING (abi, function_name)
)
SELECT contract_address, abi, call_text, function_name, return_type, result,
    CASE
        WHEN return_type = 'address' THEN @address(head)
        WHEN return_type = 'bool' THEN (ltrim(head, '0') != '')::VARCHAR
        WHEN return_type LIKE 'uint%' THEN @unsigned(head)::VARCHAR
        WHEN return_type LIKE 'int%' THEN @signed(head)::VARCHAR
        WHEN return_type = 'string' AND length(result) = 66
            THEN rtrim(try(decode(unhex(head))), chr(0))
        WHEN return_type = 'string' AND length(tail) >= 64 + 2 * @size(length_word)
            THEN try(decode(unhex(tail[65:64 + 2 * @size(length_word)])))
    END AS value
FROM tails
