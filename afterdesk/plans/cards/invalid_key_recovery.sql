WITH searched AS (
    SELECT pan, src_order AS source_order,
        row_number() OVER (PARTITION BY pan ORDER BY changed_at DESC NULLS LAST, src_order) - 1
            AS steps_back,
        [run FOR run IN regexp_extract_all(comment, '[0-9]+') IF length(run) = 11][-1]::BIGINT
            AS recovered_txn_id
    FROM derive_txn_id
), hits AS (
    SELECT * FROM searched WHERE recovered_txn_id IS NOT NULL
    QUALIFY steps_back = min(steps_back) OVER (PARTITION BY pan)
)
SELECT pan, recovered_txn_id, source_order, steps_back,
    EXISTS (SELECT 1 FROM crm_cases c WHERE c.txn_id = recovered_txn_id) AS has_case
FROM quarantine_invalid_keys LEFT JOIN hits USING (pan)
