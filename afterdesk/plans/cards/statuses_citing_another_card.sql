SELECT pan, src_order, changed_at, new_status, txn_id, min(masked_pan) AS masked_pan
FROM match_status_to_cases p
GROUP BY ALL
HAVING bool_and(right(trim(p.masked_pan, ' '), 4) <> right(trim(pan, ' '), 4))
