SELECT txn_id, phone, card_digits, auth_at, outcome, event_user, interaction_user
FROM eligible_cases
