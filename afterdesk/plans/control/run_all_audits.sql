SELECT n.audit, n.finding, count(f.finding) AS finding_rows,
    max(count(f.finding)) OVER (PARTITION BY n.audit) = 0 AS audit_clear
FROM finding_names n LEFT JOIN dated_findings f ON f.finding = n.finding
GROUP BY n.audit, n.finding
