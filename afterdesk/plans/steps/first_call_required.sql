SELECT *, handled_at + INTERVAL 30 MINUTE AS call_deadline
FROM cleaned_blocks
WHERE fraud_status = 'L'
