SELECT operation_id, exported_at AS alerted_at, delay AS delay_seconds
FROM handling_delays
WHERE operation_id IS NOT NULL AND delay > 1800
QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY exported_at, delay DESC) = 1
