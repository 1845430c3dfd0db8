WITH contacts AS (
    SELECT right(phone, 10) AS phone, 'case' AS kind, interaction_at AS event_at,
        txn_id::TEXT AS reference, interaction_user AS actor
    FROM crm_cases
    UNION SELECT phone, 'block', blocked_at, operation_id, agent FROM cleaned_blocks
    UNION SELECT phone, 'call', started_at, NULL, agent FROM exclude_phone_prefix
    UNION SELECT right(phone, 10), 'sms', created_at, NULL, NULL FROM sms_messages
)
SELECT phone, row_number() OVER in_time AS step, kind, event_at, reference, actor,
    (epoch_us(event_at) - epoch_us(lag(event_at) OVER in_time)) / 1e6 AS seconds_since_previous
FROM contacts
WHERE regexp_full_match(phone, '[0-9]{10}') AND event_at IS NOT NULL
WINDOW in_time AS (
    PARTITION BY phone ORDER BY event_at, kind, reference NULLS FIRST, actor NULLS FIRST
)
