SELECT pan, min(changed_at) AS warm_since, count(*) AS warm_changes,
    (DATE '2024-01-15' - min(changed_at)::DATE)::INTEGER AS age_days
FROM (
    SELECT * FROM derive_txn_id
    WHERE pan IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY bool_and(new_status IS NOT DISTINCT FROM '2 (WARM CARD)')
        OVER (PARTITION BY pan ORDER BY changed_at DESC, src_order)
)
GROUP BY pan
