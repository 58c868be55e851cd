WITH batches AS (
    SELECT *, regexp_extract_all(coalesce(given['ids'], ''), '\d+') AS ids,
        regexp_extract_all(coalesce(given['amounts'], ''), '\d+') AS amounts
    FROM decoded_events
    WHERE decoded_table = 'multi_token_evt_batchmoved'
)
SELECT block_number, evt_index, unnest(range(greatest(len(ids), len(amounts)))) AS position,
    contract_address, given['operator'] AS operator, given['from'] AS from_address,
    given['to'] AS to_address, unnest(ids) AS token_id, unnest(amounts) AS amount
FROM batches
