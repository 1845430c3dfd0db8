SELECT c.txn_id, c.phone, c.card_digits, c.auth_at, m.messages, m.last_sent,
    m.rejected, m.queued, m.unknown,
    CASE WHEN m.unknown > 0 THEN 'unknown' WHEN m.queued > 0 THEN 'queued' ELSE 'undelivered' END
        AS verdict
FROM eligible_cases c JOIN (
    SELECT phone, count(*) AS messages, max(created_at) AS last_sent,
        count(*) FILTER (gateway_state = 'Отклонено') AS rejected,
        count(*) FILTER (gateway_state = 'В очереди') AS queued,
        count(*) FILTER (coalesce(gateway_state, '') NOT IN ('Отклонено', 'В очереди')) AS unknown
    FROM parsed_messages
    GROUP BY phone HAVING bool_and(gateway_state IS DISTINCT FROM 'Доставлено')
) m ON m.phone IS NOT DISTINCT FROM c.phone
