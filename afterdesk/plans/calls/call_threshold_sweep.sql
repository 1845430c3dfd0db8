WITH thresholds AS (
    SELECT unnest([0, 5, 10, 15, 30, 45, 60, 120]) AS threshold_minutes
), duties AS (
    SELECT 'missing_first_call' AS finding, threshold_minutes, operation_id, EXISTS (
        SELECT 1 FROM exclude_phone_prefix c
        WHERE c.phone IS NOT DISTINCT FROM b.phone AND c.agent IS NOT DISTINCT FROM b.agent
            AND started_at BETWEEN blocked_at AND handled_at + to_minutes(threshold_minutes)
    ) AS done
    FROM first_call_required b, thresholds
    UNION ALL
    SELECT 'missing_callback', threshold_minutes, operation_id, EXISTS (
        SELECT 1 FROM exclude_phone_prefix c
        WHERE c.phone IS NOT DISTINCT FROM b.phone AND started_at BETWEEN handled_at AND closed_at
            AND abs(hour(started_at) * 60 + minute(started_at) - promised_minute)
                <= threshold_minutes
    )
    FROM callback_required b, thresholds
), checked AS (
    SELECT finding, threshold_minutes,
        NOT bool_or(done) OVER (PARTITION BY finding, threshold_minutes, operation_id) AS fails
    FROM duties
    UNION ALL
    SELECT 'sla_breach', threshold_minutes, coalesce(delay > 60 * threshold_minutes, false)
    FROM handling_delays, thresholds
)
SELECT finding, threshold_minutes, count(fails) AS checked_rows,
    count(*) FILTER (fails) AS finding_rows
FROM (
    SELECT *, unnest(['missing_first_call', 'missing_callback', 'sla_breach']) AS finding
    FROM thresholds
) LEFT JOIN checked USING (finding, threshold_minutes)
GROUP BY ALL
