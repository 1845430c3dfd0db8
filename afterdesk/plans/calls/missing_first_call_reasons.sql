WITH searched AS (
    SELECT b.*,
        (
            SELECT min(started_at) FROM exclude_phone_prefix c
            WHERE c.phone IS NOT DISTINCT FROM b.phone
                AND started_at BETWEEN blocked_at AND call_deadline
        ) AS by_colleague,
        (
            SELECT min(started_at) FROM exclude_phone_prefix c
            WHERE c.phone = b.extra_phone AND c.agent IS NOT DISTINCT FROM b.agent
                AND started_at BETWEEN blocked_at AND call_deadline
        ) AS to_extra_phone,
        (
            SELECT min(started_at) FROM exclude_phone_prefix c
            WHERE c.phone IS NOT DISTINCT FROM b.phone AND c.agent IS NOT DISTINCT FROM b.agent
                AND started_at > call_deadline AND started_at <= call_deadline + INTERVAL 24 HOUR
        ) AS too_late
    FROM missing_first_calls b
)
SELECT operation_id, phone, agent, blocked_at,
    CASE
        WHEN blocked_at IS NULL OR handled_at IS NULL THEN 'no_window'
        WHEN by_colleague IS NOT NULL THEN 'other_agent'
        WHEN to_extra_phone IS NOT NULL THEN 'extra_phone'
        WHEN too_late IS NOT NULL THEN 'late'
        ELSE 'no_call'
    END AS reason,
    CASE WHEN reason <> 'no_window' THEN coalesce(by_colleague, to_extra_phone, too_late) END
        AS evidence_at
FROM searched
