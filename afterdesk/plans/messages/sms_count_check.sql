SELECT CASE WHEN grouping(export_date) = 0 THEN 'day' ELSE 'all' END AS scope, export_date,
    count(*) FILTER (is_message) AS sms_count, count(*) FILTER (NOT is_message) AS case_count,
    sms_count = case_count AS counts_match
FROM (
    SELECT exported_at::DATE AS export_date, true AS is_message FROM sms_messages
    UNION ALL SELECT exported_at::DATE, false FROM eligible_cases
)
GROUP BY ROLLUP (export_date)
