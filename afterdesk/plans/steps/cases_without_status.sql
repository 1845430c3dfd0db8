SELECT c.* FROM prepare_cases c ANTI JOIN latest_per_key s ON s.txn_id = c.txn_id
