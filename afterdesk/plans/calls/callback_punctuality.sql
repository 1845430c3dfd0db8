WITH promises AS (
    SELECT *, row_number() OVER () AS row_id,
        handled_at::DATE + to_minutes(promised_minute) AS same_day,
        CASE WHEN same_day >= handled_at THEN same_day ELSE same_day + INTERVAL 1 DAY END AS due_at
    FROM callback_required
    WHERE handled_at IS NOT NULL AND promised_minute < 1440
        AND TRY_CAST(split_part(comment[15:19], ':', 2) AS INTEGER) < 60
)
SELECT p.operation_id, p.phone, p.handled_at, p.due_at, c.started_at AS called_at,
    (epoch_us(c.started_at) - epoch_us(p.due_at)) / 1e6 AS offset_seconds,
    coalesce(abs(offset_seconds) <= 600, false) AS on_time
FROM promises p
LEFT JOIN exclude_phone_prefix c ON c.phone = p.phone AND c.started_at >= p.handled_at
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY abs(offset_seconds), c.started_at) = 1
