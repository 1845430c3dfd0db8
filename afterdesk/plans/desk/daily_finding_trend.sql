WITH daily AS (
    SELECT finding, found_at::DATE AS finding_date, count(*) AS finding_rows
    FROM dated_findings GROUP BY ALL
)
SELECT d.finding, d.finding_date, d.finding_rows,
    sum(e.finding_rows) FILTER (e.finding_date > d.finding_date - 7) / 7 AS week_average,
    d.finding_rows - max(e.finding_rows * (e.finding_date = d.finding_date - 7)::INTEGER)
        AS week_change
FROM daily d LEFT JOIN daily e
    ON e.finding = d.finding AND e.finding_date BETWEEN d.finding_date - 7 AND d.finding_date
GROUP BY d.finding, d.finding_date, d.finding_rows
