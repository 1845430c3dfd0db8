WITH judged AS (
    SELECT interaction_user,
        EXISTS (
            SELECT 1 FROM status_rule_violations v
            WHERE v.txn_id = c.txn_id AND v.card_state IS NOT DISTINCT FROM c.card_state
                AND v.fraud_flag IS NOT DISTINCT FROM c.fraud_flag
        ) AS contradicts,
        EXISTS (SELECT 1 FROM latest_per_key s WHERE s.txn_id = c.txn_id) AS cited,
        card_state = 'Заблокирована' AND fraud_flag = 'НЕТ'
            AND coalesce(outcome, '') NOT IN ('Нет телефона', 'Нет мобильного телефона') AS owed,
        EXISTS (
            SELECT 1 FROM parsed_messages m WHERE m.phone IS NOT DISTINCT FROM right(c.phone, 10)
        ) AS messaged
    FROM crm_cases c
), users AS (
    SELECT interaction_user, count(*) AS cases, count(*) FILTER (contradicts) AS mismatched,
        count(*) FILTER (NOT cited) AS without_status, count(*) FILTER (owed) AS sms_owed,
        count(*) FILTER (owed AND NOT messaged) AS sms_missing,
        count(*) FILTER (contradicts OR (owed AND NOT messaged)) / count(*) AS error_rate
    FROM judged GROUP BY interaction_user
)
SELECT *, rank() OVER (ORDER BY error_rate DESC) AS error_rank FROM users
