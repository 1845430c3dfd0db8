WITH passed AS (
    SELECT DISTINCT b.agent, date_trunc('week', b.handled_at)::DATE AS week_start, b.operation_id
    FROM blocked_operations b ANTI JOIN audit_calls f ON f.operation_id = b.operation_id
    WHERE b.operation_id IS NOT NULL AND b.agent IS NOT NULL AND b.handled_at IS NOT NULL
)
SELECT agent, week_start,
    row_number() OVER (agent_week ORDER BY sha256('review:' || operation_id))::INTEGER AS draw_no,
    operation_id, count(*) OVER agent_week AS population
FROM passed
WINDOW agent_week AS (PARTITION BY agent, week_start)
QUALIFY draw_no <= 5
