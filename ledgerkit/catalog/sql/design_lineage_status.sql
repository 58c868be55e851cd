WITH inputs AS (
    SELECT DISTINCT * FROM (
        SELECT problem, table_name, unnest(if(
            len(@names(list_input_tables)) = 0, declared_upstream, @names(list_input_tables)))
                AS input
        FROM table_designs
    ) WHERE input != 'node'
), named AS (
    SELECT problem, table_name FROM table_designs UNION SELECT problem, input FROM inputs
), listed AS (
    SELECT table_name FROM warehouse_tables WHERE table_name NOT LIKE 'default.%'
), related AS (
    SELECT problem, table_name, design_file IS NOT NULL AS designed,
        CASE
            WHEN table_name IN (FROM listed) AND NOT ends_with(table_name, '_dev') THEN 'existing'
            WHEN table_name || '_dev' IN (FROM listed) THEN 'dev_only'
            ELSE 'new'
        END AS status,
        ARRAY(SELECT input FROM inputs i
            WHERE i.problem = n.problem AND i.table_name = n.table_name ORDER BY 1) AS upstream,
        ARRAY(SELECT i.table_name FROM inputs i
            WHERE i.problem = n.problem AND input = n.table_name ORDER BY 1) AS downstream,
        coalesce(list_sort(list_distinct(declared_downstream)), []) AS declared
    FROM named n LEFT JOIN table_designs USING (problem, table_name)
)
SELECT * EXCLUDE (declared),
    [name FOR name IN declared IF NOT list_contains(downstream, name)] AS wrong_downstream
FROM related
