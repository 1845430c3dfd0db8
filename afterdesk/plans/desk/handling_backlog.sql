WITH operations AS (
    SELECT min(blocked_at) AS arrives,
        CASE WHEN count(handled_at) > 0 THEN greatest(min(handled_at), min(blocked_at)) END
            AS leaves
    FROM blocked_operations
    WHERE operation_id IS NOT NULL
    GROUP BY operation_id HAVING count(blocked_at) > 0
), moves AS (
    SELECT arrives AS instant, 1 AS arrived, 0 AS handled FROM operations
    UNION ALL SELECT leaves, 0, 1 FROM operations WHERE leaves IS NOT NULL
), levels AS (
    SELECT *, sum(arrived - handled) OVER (ORDER BY instant) AS waiting
    FROM (
        SELECT * FROM moves UNION ALL SELECT DISTINCT date_trunc('hour', instant), 0, 0 FROM moves
    )
)
SELECT date_trunc('hour', instant) AS hour_start, sum(arrived)::BIGINT AS arrived,
    sum(handled)::BIGINT AS handled, arg_max(waiting, instant)::BIGINT AS waiting_at_end,
    max(waiting)::BIGINT AS peak_waiting
FROM levels
GROUP BY ALL
