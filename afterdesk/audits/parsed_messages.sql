-- All messages, cleaned, with what their text says.
SELECT * EXCLUDE (reading), CASE WHEN year(reading) >= 1 THEN reading END AS operation_at
FROM (
    SELECT * REPLACE (right(phone, 10) AS phone), phone AS raw_phone,
        nullif(regexp_extract(text, '[0-9]+'), '') AS card_digits,
        nullif(
            regexp_extract(text, '\d\d\.\d\d(\.\d{4})?[\t-\r\x{85}\p{Z}]\d\d:\d\d:\d\d'), ''
        ) AS time_text,
        try_strptime(
            CASE WHEN length(time_text) = 14 THEN time_text[:5] || '.2023' ELSE time_text[:10] END
                || ' ' || right(time_text, 8),
            '%d.%m.%Y %H:%M:%S'
        ) AS reading
    FROM sms_messages
)
