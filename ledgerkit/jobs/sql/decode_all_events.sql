SELECT block_number, evt_index, abi, position, contract_address, event_name, param_name,
    param_type, value
FROM event_values
