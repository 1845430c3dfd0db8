SELECT pan, src_order, changed_at, new_status, txn_key, txn_id FROM latest_per_key
