SELECT raw_phone AS phone, created_at, operation_at AS default_at,
    list_max([t FOR t IN readings IF t <= created_at AND year(t) >= 1]) AS repaired_at,
    default_at IS DISTINCT FROM repaired_at AS differs
FROM (
    SELECT *, [
        try_strptime(
            printf('%s.%04d %s', time_text[:5], year(created_at) - ago, right(time_text, 8)),
            '%d.%m.%Y %H:%M:%S'
        )
        FOR ago IN [0, 1]
    ] AS readings
    FROM parsed_messages
    WHERE length(time_text) = 14
)
