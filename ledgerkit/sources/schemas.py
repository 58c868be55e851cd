"""Explicit schemas for the input tables, which avoid a schema inference pass over the files."""

_REPLY_SCHEMA = "block_number bigint, fetched_at timestamp, payload string"

SCHEMAS = {
    "node_blocks": _REPLY_SCHEMA,
    "node_receipts": _REPLY_SCHEMA,
    "evm_blocks": """
        block_date date, block_number bigint, block_time timestamp, number_tx int,
        number_logs int""",
    "evm_transactions": """
        block_date date, block_number bigint, block_time timestamp, hash string,
        updated_time timestamp, access_list string, block_hash string, method_id string,
        data string, from_address string, gas_limit decimal(38,0), gas_price decimal(38,0),
        gas_used decimal(38,0), tx_index decimal(38,0), max_fee_per_gas decimal(38,0),
        max_priority_fee_per_gas decimal(38,0), nonce decimal(38,0),
        priority_fee_per_gas decimal(38,0), success boolean, to_address string, tx_type string,
        value decimal(38,18)""",
    "evm_logs": """
        block_date date, block_time timestamp, block_number bigint, updated_time timestamp,
        block_hash string, contract_address string, topic1 string, topic2 string, topic3 string,
        topic4 string, data string, tx_hash string, log_index int, tx_index int""",
    "token_transfers": """
        block_date date, block_number bigint, block_time timestamp, updated_time timestamp,
        contract_address string, symbol string, decimals int, tx_hash string, evt_index int,
        from_address string, to_address string, value double, tx_from string, tx_to string,
        tx_method_id string""",
    "token_registry": """
        contract_address string, updated_time timestamp, name string, symbol string,
        decimals int""",
    "contract_calls": """
        contract_address string, abi string, call_text string, result_hex string,
        called_at timestamp""",
    "abi_files": "abi string, abi_json string",
    "etf_csv_lines": "line_no bigint, line_text string",
    "warehouse_tables": """
        table_name string, frequent_type string, from_block bigint, to_block bigint,
        from_epoch_second bigint, to_epoch_second bigint, list_input_tables string, is_lock int,
        index_columns int, sql_source string""",
    "table_designs": """
        design_file string, problem string, table_name string, list_input_tables string,
        declared_upstream array<string>, declared_downstream array<string>""",
}
