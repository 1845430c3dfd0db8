SELECT pan, src_order, changed_at, new_status, txn_id, count(*) AS cases,
    count(*) FILTER (breaks_rule) AS breaking_cases
FROM judged_pairs
GROUP BY ALL
HAVING breaking_cases > 0
