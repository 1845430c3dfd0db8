WITH cited AS (
    SELECT row_number() OVER () AS row_id, txn_id, interaction_at, card_state, fraud_flag, pan
    FROM crm_cases
    LEFT JOIN (SELECT DISTINCT txn_id, pan FROM derive_txn_id WHERE pan IS NOT NULL) USING (txn_id)
    WHERE txn_id IS NOT NULL AND interaction_at IS NOT NULL
)
SELECT c.* EXCLUDE (row_id), s.src_order, s.changed_at, s.new_status AS status_then
FROM cited c LEFT JOIN derive_txn_id s ON s.pan = c.pan AND s.changed_at <= c.interaction_at
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY s.changed_at DESC, s.src_order) = 1
