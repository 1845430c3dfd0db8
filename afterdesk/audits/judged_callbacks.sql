-- Each block that promises a callback, and whether that promise itself was kept.
SELECT b.*, EXISTS (
    SELECT 1 FROM exclude_phone_prefix c
    WHERE c.phone IS NOT DISTINCT FROM b.phone
        AND c.started_at BETWEEN b.handled_at AND b.closed_at
        AND abs(hour(c.started_at) * 60 + minute(c.started_at) - b.promised_minute) <= 10
) AS done
FROM callback_required b
