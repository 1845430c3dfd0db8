SELECT finding, src_order, pan, changed_at, new_status, comment, txn_id, card_state, fraud_flag,
    auth_at, event_user, interaction_user
FROM (
    SELECT 'status_mismatch' AS finding, * FROM status_rule_violations
    UNION ALL BY NAME SELECT 'status_only' AS finding, * FROM statuses_without_case
    UNION ALL BY NAME SELECT 'case_only' AS finding, * FROM cases_without_status
    UNION ALL BY NAME SELECT 'invalid_key' AS finding, * FROM quarantine_invalid_keys
)
