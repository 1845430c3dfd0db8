SELECT * REPLACE (
    coalesce(s.txn_key, lead(s.txn_key) OVER newest_first) AS txn_key,
    CASE WHEN s.txn_key IS NULL THEN lead(s.txn_id) OVER newest_first ELSE s.txn_id END AS txn_id
)
FROM derive_txn_id s
WHERE pan IS NOT NULL
WINDOW newest_first AS (PARTITION BY pan ORDER BY changed_at DESC NULLS LAST, src_order)
QUALIFY row_number() OVER newest_first = 1
