SELECT operation_id, 'first_call' AS duty, phone, extra_phone, agent, blocked_at AS window_start,
    call_deadline AS window_end, NULL::INTEGER AS promised_minute
FROM first_call_required
UNION ALL
SELECT operation_id, 'callback', phone, extra_phone, agent, handled_at, closed_at, promised_minute
FROM callback_required
