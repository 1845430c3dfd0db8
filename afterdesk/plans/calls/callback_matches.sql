SELECT b.operation_id, b.phone, b.handled_at, b.promised_minute,
    count(*) OVER (PARTITION BY row_id) AS matching_calls, c.src_order AS call_order, c.started_at,
    abs(hour(c.started_at) * 60 + minute(c.started_at) - b.promised_minute)::INTEGER AS minutes_off,
    c.agent AS call_agent
FROM (SELECT *, row_number() OVER () AS row_id FROM callback_required) b
JOIN exclude_phone_prefix c ON c.phone IS NOT DISTINCT FROM b.phone
WHERE c.started_at BETWEEN b.handled_at AND b.closed_at AND minutes_off <= 10
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY minutes_off, c.started_at, c.src_order) = 1
