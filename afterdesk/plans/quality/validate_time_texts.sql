SELECT source_table, raw_text, count(*) AS bad_rows,
    min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at
FROM (
    SELECT 'status_changes' AS source_table, changed_at AS raw_text, exported_at FROM status_changes
    UNION ALL SELECT 'crm_cases', auth_at, exported_at FROM crm_cases
) JOIN time_texts USING (raw_text)
WHERE read_at IS NULL
GROUP BY ALL
