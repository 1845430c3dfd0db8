SELECT c.* EXCLUDE (event_type, has_note, event_at) REPLACE (t.read_at AS auth_at)
FROM crm_cases c LEFT JOIN time_texts t ON t.raw_text = c.auth_at
