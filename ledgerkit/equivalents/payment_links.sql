SELECT DISTINCT from_address, to_address FROM transfers
WHERE amount > 0 AND from_address != to_address
    AND NOT @is_zero_address(from_address) AND NOT @is_zero_address(to_address)
