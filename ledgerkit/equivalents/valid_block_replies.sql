SELECT DISTINCT block_number, fetched_at, payload, doc
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM node_blocks)
WHERE json_type(doc, '$.transactions') = 'ARRAY'
    AND list_count(json_extract_string(doc, ['$.number', '$.hash', '$.timestamp'])) = 3
    AND len([tx FOR tx IN json_extract(doc, '$.transactions[*]')
        IF 9 > list_count(json_extract_string(tx, [
            '$.hash', '$.nonce', '$.transactionIndex', '$.from', '$.value', '$.gasPrice', '$.gas',
            '$.input', '$.type']))]) = 0
