WITH marked AS (
    SELECT *, started_at > lag(started_at) OVER (PARTITION BY phone ORDER BY started_at)
        + INTERVAL 15 MINUTE AS opens
    FROM exclude_phone_prefix
    WHERE phone IS NOT NULL AND started_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY phone ORDER BY started_at) AS bout
    FROM marked
)
SELECT phone, min(started_at) AS first_at, max(started_at) AS last_at, count(*) AS attempts,
    count(*) FILTER (failed = 1 AND cancelled = 1) AS cancelled_calls,
    count(*) FILTER (failed = 0) > 0 AS reached
FROM numbered
GROUP BY phone, bout
