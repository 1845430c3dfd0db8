SELECT blocked_at::DATE AS block_date, count(*) AS blocks, count(delay) AS handled,
    count(*) FILTER (delay > 1800) AS breaches, breaches / nullif(handled, 0) AS breach_rate,
    quantile_cont(delay, 0.5) AS median_seconds, quantile_cont(delay, 0.95) AS p95_seconds
FROM handling_delays
WHERE blocked_at IS NOT NULL
GROUP BY block_date
