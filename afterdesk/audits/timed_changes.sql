-- All status changes with their time read.
SELECT s.* EXCLUDE (service) REPLACE (t.read_at AS changed_at)
FROM status_changes s LEFT JOIN time_texts t ON t.raw_text = s.changed_at
