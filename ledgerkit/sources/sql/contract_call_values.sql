SELECT contract_address, abi, call_text, function_name, return_type,
    CASE
        WHEN value IS NOT NULL THEN 'ok'
        WHEN return_type IS NULL THEN 'unknown_function'
        WHEN result IS NULL THEN 'no_answer'
        ELSE 'undecodable'
    END AS status,
    value
FROM call_answers
