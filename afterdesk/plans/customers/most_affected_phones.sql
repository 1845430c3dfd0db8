WITH counted AS (
    SELECT phone,
        count(DISTINCT matter) FILTER (finding = 'missing_sms') AS missing_sms,
        count(DISTINCT matter) FILTER (finding = 'missing_first_call') AS missing_first_calls,
        count(DISTINCT matter) FILTER (finding = 'missing_callback') AS missing_callbacks,
        count(DISTINCT matter) FILTER (finding = 'sla_breach') AS sla_breaches,
        missing_sms + missing_first_calls + missing_callbacks + sla_breaches AS failures
    FROM (
        SELECT finding, phone, operation_id AS matter FROM audit_calls
        UNION ALL SELECT 'missing_sms', phone, txn_id::TEXT FROM cases_without_sms
    )
    WHERE regexp_full_match(phone, '[0-9]{10}')
    GROUP BY phone
)
SELECT row_number() OVER (ORDER BY failures DESC, phone)::INTEGER AS rank_no, *
FROM counted
WHERE failures > 0
QUALIFY rank_no <= 100
