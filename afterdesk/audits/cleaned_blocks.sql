-- All blocks with cleaned phones and the default end.
SELECT * REPLACE (
    right(phone, 10) AS phone,
    right(extra_phone, 10) AS extra_phone,
    coalesce(closed_at, CAST(handled_at AS DATE) + INTERVAL 1 DAY) AS closed_at
)
FROM blocked_operations
