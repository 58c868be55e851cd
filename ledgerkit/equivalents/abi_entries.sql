SELECT abi, item ->> 'type' AS kind, item ->> 'name' AS item_name, item,
    (item ->> 'name') || '(' || array_to_string(item ->> '$.inputs[*].type', ',') || ')'
        AS signature
FROM (SELECT abi, unnest(abi_json::JSON -> '$[*]') AS item FROM abi_files)
