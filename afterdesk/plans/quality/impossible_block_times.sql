SELECT problem, operation_id, agent, blocked_at, handled_at, closed_at, exported_at
FROM blocked_operations, LATERAL (VALUES
    ('handled_but_never_blocked', handled_at IS NOT NULL AND blocked_at IS NULL),
    ('closed_but_never_handled', closed_at IS NOT NULL AND handled_at IS NULL),
    ('handled_before_blocked', handled_at < blocked_at),
    ('closed_before_handled', closed_at < handled_at),
    ('later_than_its_export', greatest(blocked_at, handled_at, closed_at) > exported_at)
) AS checks (problem, applies)
WHERE applies
