SELECT *,
    CASE WHEN new_status = '2 (WARM CARD)' THEN right(comment, 11) END AS txn_key,
    CASE WHEN regexp_full_match(txn_key, ' *[0-9]+ *') THEN TRY_CAST(txn_key AS BIGINT) END
        AS txn_id
FROM timed_changes
WHERE new_status IS DISTINCT FROM '50 (AUTO LOCKED CARD)'
