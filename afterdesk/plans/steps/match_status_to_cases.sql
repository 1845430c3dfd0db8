SELECT s.*, c.* EXCLUDE (txn_id, exported_at), c.exported_at AS case_exported_at
FROM latest_per_key s JOIN prepare_cases c ON c.txn_id = s.txn_id
