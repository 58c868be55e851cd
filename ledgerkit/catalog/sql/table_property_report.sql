WITH files AS (
    SELECT table_name, string_split(replace(sql_source, chr(64), '$'), '[nl]') AS lines
    FROM warehouse_tables
), header AS (
    SELECT table_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no,
        list_position(lines, '===') AS separator
    FROM files
), settings AS (
    SELECT table_name, trim(split_part(line, '=', 1)) AS property,
        trim(line[strpos(line, '=') + 1:]) AS value
    FROM header
    WHERE line_no < separator AND line LIKE '%=%'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY table_name, property)
), properties AS (
    UNPIVOT (
        SELECT table_name, frequent_type AS frequentType, from_block::VARCHAR AS fromBlock,
            to_block::VARCHAR AS toBlock, from_epoch_second::VARCHAR AS fromEpochSecond,
            to_epoch_second::VARCHAR AS toEpochSecond, is_lock::VARCHAR AS isLock,
            list_input_tables AS listInputTables
        FROM warehouse_tables
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME property VALUE value
)
SELECT table_name, 'table' AS origin, property, value, property != 'listInputTables' AS important
FROM properties
UNION ALL
SELECT table_name, 'header', property,
    replace(value, '${chain_name}', regexp_split_to_array(table_name, '[_.]')[1]), false
FROM settings
