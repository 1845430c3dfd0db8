SELECT reason, phone, card_digits, operation_at, txn_id, outcome, text
FROM (
    SELECT 'Нет SMS' AS reason, * FROM cases_without_sms
    UNION ALL BY NAME SELECT 'Нет в CRM' AS reason, * FROM sms_without_case
)
