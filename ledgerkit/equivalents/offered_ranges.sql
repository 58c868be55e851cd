WITH common AS (
    SELECT t.table_name, max(r.from_block) AS low, min(r.to_block) AS high,
        bool_and(r.from_block IS NOT NULL) AND low <= high AS is_offered
    FROM warehouse_tables t
    JOIN upstreams USING (table_name)
    LEFT JOIN block_ranges r ON r.table_name = upstream
    WHERE frequent_type = 'block'
    GROUP BY t.table_name
)
SELECT table_name, if(is_offered, low, NULL) AS available_from,
    if(is_offered, high, NULL) AS available_to, from_block, to_block,
    coalesce(from_block > high + 1 OR to_block < low - 1, false) AS is_apart
FROM common LEFT JOIN block_ranges USING (table_name)
