SELECT * FROM latest_per_key WHERE txn_id IS NULL
