WITH RECURSIVE edges AS (
    SELECT * FROM upstreams WHERE upstream != table_name
), bound AS (
    SELECT count(*) AS too_deep FROM warehouse_tables
), walks (node, depth) AS (
    (SELECT table_name, 0::BIGINT FROM warehouse_tables
    UNION
    SELECT upstream, (FROM bound)
    FROM edges ANTI JOIN warehouse_tables t ON t.table_name = upstream)
    UNION
    SELECT table_name, least(depth + 1, (FROM bound)) FROM walks JOIN edges ON upstream = node
)
SELECT table_name, nullif(max(depth), (FROM bound)) AS stage, max(depth) < (FROM bound) AS runnable
FROM warehouse_tables JOIN walks ON node = table_name
GROUP BY table_name
