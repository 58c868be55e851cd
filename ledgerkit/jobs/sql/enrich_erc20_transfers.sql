SELECT * FROM enriched_transfers
