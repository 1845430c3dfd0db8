SELECT b.operation_id, b.phone, b.handled_at, b.closed_at, b.promised_minute,
    c.started_at AS called_at,
    abs(hour(c.started_at) * 60 + minute(c.started_at) - b.promised_minute)::INTEGER AS minutes_off
FROM (SELECT *, row_number() OVER () AS row_id FROM callback_required) b
JOIN exclude_phone_prefix c ON c.phone IS NOT DISTINCT FROM b.phone
WHERE c.started_at BETWEEN b.handled_at AND b.closed_at AND minutes_off <= 10
QUALIFY row_number() OVER (PARTITION BY row_id, c.started_at::DATE ORDER BY c.started_at) = 1
