WITH edges AS (SELECT * FROM upstreams WHERE table_name NOT LIKE 'default.%'), listed AS (
    SELECT table_name,
        ARRAY(SELECT upstream FROM edges WHERE table_name = t.table_name ORDER BY 1) AS reads,
        ARRAY(SELECT table_name FROM edges WHERE upstream = t.table_name ORDER BY 1) AS feeds,
        list_contains(@names(list_input_tables), 'node') AS reads_node
    FROM warehouse_tables t
    WHERE table_name NOT LIKE 'default.%'
)
SELECT table_name, reads AS upstream, feeds AS downstream, len(reads) = 0 AS is_root,
    len(feeds) = 0 AS is_leaf, reads_node
FROM listed
