SELECT finding, operation_id, phone, agent, fraud_status, blocked_at, handled_at, closed_at,
    comment, src_order, started_at, dialing
FROM (
    SELECT 'missing_first_call' AS finding, * FROM missing_first_calls
    UNION ALL BY NAME SELECT 'missing_callback' AS finding, * FROM missing_callbacks
    UNION ALL BY NAME SELECT 'sla_breach' AS finding, * FROM sla_breaches
    UNION ALL BY NAME SELECT 'cancelled_call' AS finding, * FROM cancelled_calls
)
