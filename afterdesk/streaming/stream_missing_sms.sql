SELECT phone, reason, count(*) AS open_rows, min(exported_at) AS open_since
FROM (
    SELECT phone, 'Нет SMS' AS reason, exported_at FROM cases_without_sms
    UNION ALL SELECT phone, 'Нет в CRM', exported_at FROM sms_without_case
)
GROUP BY ALL
