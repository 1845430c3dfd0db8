-- One row per row of any finding, with the time that dates it.
SELECT finding, CASE WHEN finding = 'case_only' THEN auth_at ELSE changed_at END AS found_at
FROM audit_statuses
UNION ALL SELECT 'missing_sms', operation_at FROM cases_without_sms
UNION ALL SELECT 'missing_case', operation_at FROM sms_without_case
UNION ALL SELECT finding, coalesce(started_at, blocked_at) FROM audit_calls
