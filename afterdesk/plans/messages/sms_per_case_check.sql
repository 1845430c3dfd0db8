WITH compared AS (
    SELECT c.row_id, c.txn_id, c.phone, c.card_digits, c.auth_at, m.created_at,
        m.phone IS NOT NULL AS messaged,
        m.created_at BETWEEN c.auth_at AND c.auth_at + INTERVAL 24 HOUR AS timely,
        timely AND m.card_digits = c.card_digits AS fitting
    FROM (SELECT *, row_number() OVER () AS row_id FROM eligible_cases) c
    LEFT JOIN parsed_messages m ON m.phone = c.phone
)
SELECT txn_id, phone, card_digits, auth_at,
    CASE
        WHEN phone IS NULL OR auth_at IS NULL THEN 'uncheckable'
        WHEN bool_or(fitting) THEN 'sent'
        WHEN bool_or(timely) THEN 'other_card'
        WHEN bool_or(messaged) THEN 'other_time'
        ELSE 'none'
    END AS verdict,
    min(created_at) FILTER (fitting) AS sent_at
FROM compared
GROUP BY row_id, txn_id, phone, card_digits, auth_at
