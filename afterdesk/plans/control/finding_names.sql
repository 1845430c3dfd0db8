-- The ten findings and their audits.
SELECT audit, unnest(findings) AS finding
FROM (VALUES
    ('status', ['status_mismatch', 'status_only', 'case_only', 'invalid_key']),
    ('sms', ['missing_sms', 'missing_case']),
    ('call', ['missing_first_call', 'missing_callback', 'sla_breach', 'cancelled_call'])
) AS audits (audit, findings)
