WITH delivered AS (
    SELECT 'status_changes' AS source_table, exported_at, t.read_at AS own_time,
        [pan, changed_at, new_status, comment, service] AS content
    FROM status_changes s LEFT JOIN time_texts t ON t.raw_text = s.changed_at
    UNION ALL SELECT 'crm_cases', exported_at, interaction_at,
        [txn_id::TEXT, card_state, fraud_flag, outcome, phone, masked_pan, auth_at, event_user,
            interaction_user, event_type, has_note, event_at::TEXT, interaction_at::TEXT]
    FROM crm_cases
    UNION ALL SELECT 'sms_messages', exported_at, created_at,
        [phone, text, created_at::TEXT, gateway_state]
    FROM sms_messages
    UNION ALL SELECT 'blocked_operations', exported_at, greatest(blocked_at, handled_at, closed_at),
        [operation_id, phone, extra_phone, agent, fraud_status, blocked_at::TEXT, handled_at::TEXT,
            closed_at::TEXT, comment, channel, amount::TEXT]
    FROM blocked_operations
    UNION ALL SELECT 'call_attempts', exported_at, started_at,
        [phone, agent, started_at::TEXT, dialing, failed::TEXT, cancelled::TEXT]
    FROM call_attempts
)
SELECT source_table, exported_at, count(*) AS total_rows,
    count(DISTINCT content) FILTER (is_new) AS new_rows,
    count(DISTINCT content) FILTER (NOT is_new) AS resent_rows,
    count(*) - count(DISTINCT content) AS doubled_rows,
    count(DISTINCT content) FILTER (is_new AND exported_at::DATE - own_time::DATE > 1) AS late_rows
FROM (
    SELECT *, exported_at = min(exported_at) OVER (PARTITION BY source_table, content) AS is_new
    FROM delivered
)
GROUP BY ALL
