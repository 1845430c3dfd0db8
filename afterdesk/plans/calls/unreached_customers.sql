SELECT b.operation_id, b.phone, b.agent, b.blocked_at,
    count(*) FILTER (c.phone = b.phone) AS attempts,
    count(*) FILTER (c.phone = b.phone AND c.cancelled = 1) AS cancelled_attempts,
    count(*) FILTER (c.phone = b.extra_phone) AS extra_attempts,
    count(*) FILTER (c.phone = b.extra_phone AND c.failed = 0) > 0 AS extra_answered
FROM (SELECT *, row_number() OVER () AS row_id FROM first_call_required) b
JOIN exclude_phone_prefix c
    ON c.agent = b.agent AND c.started_at BETWEEN b.blocked_at AND b.call_deadline
GROUP BY row_id, b.operation_id, b.phone, b.agent, b.blocked_at
HAVING attempts > 0 AND count(*) FILTER (c.phone = b.phone AND c.failed = 1) = attempts
