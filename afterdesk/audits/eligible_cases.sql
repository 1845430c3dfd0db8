-- The cases that are owed a message, cleaned.
SELECT * REPLACE (right(phone, 10) AS phone), phone AS raw_phone,
    CASE WHEN length(masked_pan) > 8 THEN masked_pan[10:13] ELSE masked_pan[4:8] END AS card_digits
FROM prepare_cases
WHERE card_state = 'Заблокирована' AND fraud_flag = 'НЕТ'
    AND (outcome IS NULL OR outcome NOT IN ('Нет телефона', 'Нет мобильного телефона'))
