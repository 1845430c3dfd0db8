SELECT (3 - bit_count(grouping(month_start, channel, fraud_status)))::INTEGER AS depth,
    month_start, channel, fraud_status, count(*) AS blocks,
    count(*) FILTER (handled_at IS NULL) AS unhandled, count(*) FILTER (delay > 1800) AS breaches,
    avg(delay) AS mean_seconds, breaches / nullif(count(delay), 0) AS breach_rate
FROM (SELECT *, date_trunc('month', blocked_at)::DATE AS month_start FROM handling_delays)
GROUP BY ROLLUP (month_start, channel, fraud_status)
HAVING count(*) > 0
