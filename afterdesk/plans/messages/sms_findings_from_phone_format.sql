WITH sides AS (
    SELECT *,
        nullif(regexp_extract(regexp_replace(raw_phone, '[^0-9]', '', 'g'), '[0-9]{10}$'), '')
            AS phone_digits
    FROM (
        SELECT 'Нет SMS' AS reason, raw_phone, phone FROM eligible_cases
        UNION ALL SELECT 'Нет в CRM', raw_phone, phone FROM parsed_messages
    )
)
SELECT reason, raw_phone, phone_digits, count(*) AS finding_rows
FROM sides s
WHERE NOT EXISTS (SELECT 1 FROM sides o WHERE o.reason <> s.reason AND o.phone = s.phone)
    AND EXISTS (
        SELECT 1 FROM sides o WHERE o.reason <> s.reason AND o.phone_digits = s.phone_digits
    )
GROUP BY ALL
