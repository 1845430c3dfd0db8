-- Each latest status with each of its cases, and whether the pair breaks a rule (null: no rule).
SELECT *,
    CASE new_status
        WHEN '0 (VALID CARD)' THEN card_state IS DISTINCT FROM 'Активна'
        WHEN '2 (WARM CARD)'
            THEN card_state IS DISTINCT FROM 'Заблокирована' OR fraud_flag IS DISTINCT FROM 'НЕТ'
        WHEN '10 (PICK UP, SPECIAL CONDITION)'
            THEN card_state IS DISTINCT FROM 'Заблокирована' OR fraud_flag IS DISTINCT FROM 'ДА'
    END AS breaks_rule
FROM match_status_to_cases
