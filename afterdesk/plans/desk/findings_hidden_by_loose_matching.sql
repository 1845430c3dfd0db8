WITH duties AS (
    SELECT 'missing_first_call' AS finding, operation_id, phone, blocked_at, done,
        phone IS NULL OR agent IS NULL AS has_null_key
    FROM judged_first_calls
    UNION ALL
    SELECT 'missing_callback', operation_id, phone, blocked_at, done, phone IS NULL
    FROM judged_callbacks
)
SELECT 'missing_sms' AS finding, 'null_key' AS cause, phone, txn_id, NULL AS operation_id,
    interaction_at AS event_at
FROM eligible_cases
WHERE phone IS NULL AND EXISTS (SELECT 1 FROM sms_messages m WHERE m.phone IS NULL)
UNION ALL
SELECT 'missing_case', 'null_key', phone, NULL, NULL, created_at
FROM sms_messages
WHERE phone IS NULL AND EXISTS (SELECT 1 FROM eligible_cases c WHERE c.phone IS NULL)
UNION ALL
SELECT finding, CASE WHEN done THEN 'null_key' ELSE 'shared_operation_id' END, phone, NULL,
    operation_id, blocked_at
FROM duties
QUALIFY bool_or(done) OVER (PARTITION BY finding, operation_id) AND (has_null_key OR NOT done)
