SELECT m.* EXCLUDE (raw_phone, time_text)
FROM parsed_messages m ANTI JOIN eligible_cases c ON c.phone IS NOT DISTINCT FROM m.phone
