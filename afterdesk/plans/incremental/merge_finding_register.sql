WITH runs AS (
    SELECT date_trunc('month', exported_at)::DATE AS run FROM blocked_operations
    UNION SELECT date_trunc('month', exported_at)::DATE FROM call_attempts
), reported AS (
    SELECT 'missing_first_call' AS finding, b.operation_id, run
    FROM runs JOIN first_call_required b ON b.exported_at < run + INTERVAL 1 MONTH
    LEFT JOIN exclude_phone_prefix c ON c.exported_at < run + INTERVAL 1 MONTH
        AND c.phone IS NOT DISTINCT FROM b.phone AND c.agent IS NOT DISTINCT FROM b.agent
        AND c.started_at BETWEEN b.blocked_at AND b.call_deadline
    GROUP BY ALL HAVING count(c.src_order) = 0
    UNION ALL
    SELECT 'missing_callback', b.operation_id, run
    FROM runs JOIN callback_required b ON b.exported_at < run + INTERVAL 1 MONTH
    LEFT JOIN exclude_phone_prefix c ON c.exported_at < run + INTERVAL 1 MONTH
        AND c.phone IS NOT DISTINCT FROM b.phone
        AND c.started_at BETWEEN b.handled_at AND b.closed_at
        AND abs(hour(c.started_at) * 60 + minute(c.started_at) - b.promised_minute) <= 10
    GROUP BY ALL HAVING count(c.src_order) = 0
    UNION ALL
    SELECT 'sla_breach', b.operation_id, run
    FROM runs JOIN sla_breaches b ON b.exported_at < run + INTERVAL 1 MONTH
), entries AS (
    SELECT finding, operation_id, min(run) AS first_run, max(run) AS last_run
    FROM reported WHERE operation_id IS NOT NULL GROUP BY ALL
)
SELECT e.*, CASE WHEN min(run) IS NULL THEN 'open' ELSE 'resolved' END AS state,
    min(run) AS resolved_run
FROM entries e LEFT JOIN runs ON run > last_run
GROUP BY ALL
