SELECT operation_id, count(*) AS promise_rows, min(handled_at) AS promised_since
FROM missing_callbacks
WHERE operation_id IS NOT NULL
GROUP BY operation_id
