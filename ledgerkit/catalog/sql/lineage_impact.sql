WITH RECURSIVE walks (source_table, affected_table, distance) AS (
    SELECT upstream, table_name, 1 FROM upstreams
    UNION
    SELECT source_table, table_name, distance + 1
    FROM walks JOIN upstreams ON upstream = affected_table
    WHERE distance < (SELECT count(*) FROM warehouse_tables)
)
SELECT source_table, affected_table, min(distance) AS distance FROM walks GROUP BY ALL
