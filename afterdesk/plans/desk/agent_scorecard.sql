SELECT agent, date_trunc('month', happened_at)::DATE AS month_start,
    count(*) FILTER (kind = 'block') AS blocks,
    count(*) FILTER (kind = 'call') AS calls,
    count(*) FILTER (kind = 'first_call') AS first_calls_due,
    count(*) FILTER (kind = 'callback') AS callbacks_due,
    count(*) FILTER (kind = 'missing_first_call') AS missing_first_calls,
    count(*) FILTER (kind = 'missing_callback') AS missing_callbacks,
    count(*) FILTER (kind = 'sla_breach') AS sla_breaches,
    count(*) FILTER (kind = 'cancelled_call') AS cancelled_calls
FROM (
    SELECT 'block' AS kind, agent, blocked_at AS happened_at FROM blocked_operations
    UNION ALL SELECT 'call', agent, started_at FROM exclude_phone_prefix
    UNION ALL SELECT 'first_call', agent, blocked_at FROM first_call_required
    UNION ALL SELECT 'callback', agent, blocked_at FROM callback_required
    UNION ALL SELECT finding, agent, coalesce(started_at, blocked_at) FROM audit_calls
)
GROUP BY ALL
