SELECT b.operation_id, b.phone, b.agent, b.blocked_at, b.call_deadline,
    c.src_order AS call_order, c.started_at, c.failed
FROM first_call_required b JOIN exclude_phone_prefix c
    ON c.phone IS NOT DISTINCT FROM b.phone AND c.agent IS NOT DISTINCT FROM b.agent
    AND c.started_at BETWEEN b.blocked_at AND b.call_deadline
