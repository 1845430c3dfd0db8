SELECT c.* EXCLUDE (raw_phone) RENAME (auth_at AS operation_at)
FROM eligible_cases c ANTI JOIN parsed_messages m ON m.phone IS NOT DISTINCT FROM c.phone
