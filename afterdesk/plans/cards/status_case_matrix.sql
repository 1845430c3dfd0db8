SELECT new_status, card_state, fraud_flag,
    CASE breaks_rule WHEN true THEN 'mismatch' WHEN false THEN 'ok' ELSE 'no_rule' END AS verdict,
    count(*) AS pairs, count(DISTINCT pan) AS cards
FROM judged_pairs
GROUP BY ALL
