SELECT DISTINCT b.operation_id, b.phone, b.agent, b.blocked_at, b.call_deadline
FROM first_call_required b
ANTI JOIN exclude_phone_prefix c
    ON c.phone IS NOT DISTINCT FROM b.phone AND c.agent IS NOT DISTINCT FROM b.agent
    AND c.started_at BETWEEN b.blocked_at AND b.call_deadline
    AND c.started_at >= c.exported_at - INTERVAL 168 HOUR
WHERE b.handled_at IS NOT NULL AND b.blocked_at >= b.exported_at - INTERVAL 168 HOUR
