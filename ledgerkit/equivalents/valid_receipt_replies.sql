SELECT DISTINCT block_number, fetched_at, payload, doc
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM node_receipts)
WHERE json_type(doc) = 'ARRAY'
    AND len([receipt FOR receipt IN json_extract(doc, '$[*]')
        IF json_type(receipt, '$.logs') IS DISTINCT FROM 'ARRAY'
            OR 6 > list_count(json_extract_string(receipt, [
                '$.blockHash', '$.transactionHash', '$.transactionIndex', '$.from', '$.gasUsed',
                '$.status']))]) = 0
    AND len([kind FOR kind IN json_type(doc, '$[*].logs[*]') IF kind != 'OBJECT']) = 0
