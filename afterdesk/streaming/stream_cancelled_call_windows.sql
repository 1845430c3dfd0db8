WITH admitted AS (
    SELECT DISTINCT * EXCLUDE (src_order, exported_at)
    FROM call_attempts
    WHERE started_at >= exported_at - INTERVAL 168 HOUR AND agent IS NOT NULL
        AND left(phone, 2) IS DISTINCT FROM '48'
), windowed AS (
    SELECT substr(agent, 5) AS agent, failed, cancelled,
        time_bucket(INTERVAL 30 MINUTE, started_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM admitted
)
SELECT agent, window_start, count(*) AS calls, count(*) FILTER (failed = 1) AS failed_calls,
    count(*) FILTER (failed = 1 AND cancelled = 1) AS cancelled_calls
FROM windowed
GROUP BY ALL
HAVING cancelled_calls > 0
