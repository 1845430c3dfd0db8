SELECT s.* FROM latest_per_key s ANTI JOIN crm_cases c ON c.txn_id = s.txn_id
WHERE s.txn_id IS NOT NULL
