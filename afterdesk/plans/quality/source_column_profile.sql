WITH occurrences AS (
    SELECT 'status_changes' AS source_table, column_name, value
    FROM status_changes UNPIVOT INCLUDE NULLS (value FOR column_name IN (pan, new_status, comment))
    UNION ALL SELECT 'crm_cases', column_name, value
    FROM crm_cases UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (card_state, fraud_flag, outcome, phone, masked_pan)
    )
    UNION ALL SELECT 'sms_messages', 'phone', phone FROM sms_messages
    UNION ALL SELECT 'blocked_operations', column_name, value
    FROM blocked_operations UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (operation_id, phone, agent, fraud_status)
    )
    UNION ALL SELECT 'call_attempts', column_name, value
    FROM call_attempts UNPIVOT INCLUDE NULLS (value FOR column_name IN (phone, agent))
)
SELECT source_table, column_name, count(*) AS total_rows,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_rows,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(frequency) FILTER (value IS NOT NULL) AS top_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_table, column_name, value) AS frequency
    FROM occurrences
)
GROUP BY ALL
