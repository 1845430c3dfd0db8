SELECT line_no, src_order, pan, changed_at, new_status, coalesce(own_key, next_key) AS txn_key,
    own_key IS NULL AND next_key IS NOT NULL AS key_carried
FROM (
    SELECT *, row_number() OVER audit_order AS line_no, txn_key AS own_key,
        CASE WHEN lead(pan) OVER audit_order = pan THEN lead(txn_key) OVER audit_order END
            AS next_key
    FROM derive_txn_id
    WINDOW audit_order AS (ORDER BY pan DESC NULLS LAST, changed_at DESC NULLS LAST, src_order)
)
