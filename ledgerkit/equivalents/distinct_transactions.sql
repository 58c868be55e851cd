SELECT DISTINCT *, hash AS tx_hash FROM evm_transactions
