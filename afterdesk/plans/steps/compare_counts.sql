SELECT *, sms_count = case_count AS counts_match
FROM (
    SELECT (SELECT count(*) FROM sms_messages) AS sms_count,
        (SELECT count(*) FROM eligible_cases) AS case_count
)
