SELECT DISTINCT *, min(exported_at) OVER (PARTITION BY operation_id) AS first_exported_at
FROM blocked_operations
WHERE operation_id IS NOT NULL
QUALIFY exported_at = max(exported_at) OVER (PARTITION BY operation_id)
