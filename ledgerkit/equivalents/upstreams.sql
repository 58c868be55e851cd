SELECT * FROM (SELECT table_name, unnest(@names(list_input_tables)) AS upstream
    FROM warehouse_tables)
WHERE upstream != 'node'
