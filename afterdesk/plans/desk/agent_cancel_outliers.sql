WITH weekly AS (
    SELECT agent, date_trunc('week', started_at)::DATE AS week_start, count(*) AS n,
        count(*) FILTER (cancelled = 1) AS k
    FROM exclude_phone_prefix
    WHERE failed = 1 AND agent IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (sum(k) OVER same_week - k) / nullif(sum(n) OVER same_week - n, 0) AS p
    FROM weekly WINDOW same_week AS (PARTITION BY week_start)
)
SELECT agent, week_start, n AS failed_calls, k AS cancelled_calls, p AS peer_rate,
    (k - n * p) / nullif(sqrt(n * p * (1 - p)), 0) AS z_score,
    coalesce(z_score > 3, false) AS outlier
FROM compared
