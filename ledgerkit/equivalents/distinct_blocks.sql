SELECT DISTINCT *, epoch(block_time)::BIGINT AS second FROM evm_blocks
