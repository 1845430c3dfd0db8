WITH starts AS (
    SELECT * FROM timed_changes
    WHERE pan IS NOT NULL AND new_status IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY new_status IS DISTINCT FROM
        lag(new_status) OVER (PARTITION BY pan ORDER BY changed_at, src_order DESC)
), spans AS (
    SELECT pan, new_status AS from_status, lead(new_status) OVER in_time AS to_status,
        date_diff('second', changed_at, lead(changed_at) OVER in_time) AS duration
    FROM starts
    WINDOW in_time AS (PARTITION BY pan ORDER BY changed_at, src_order DESC)
)
SELECT from_status, to_status, count(*) AS periods, count(DISTINCT pan) AS cards,
    avg(duration) AS mean_seconds, max(duration) AS max_seconds
FROM spans
GROUP BY ALL
