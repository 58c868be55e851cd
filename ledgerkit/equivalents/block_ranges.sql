SELECT table_name, from_block, to_block FROM warehouse_tables
WHERE frequent_type = 'block' AND from_block <= to_block
