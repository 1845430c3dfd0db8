-- Every distinct time text of the changes and cases, with the time that it spells, if any.
SELECT raw_text, CASE WHEN year(reading) >= 1 THEN reading END AS read_at
FROM (
    SELECT raw_text, trim(raw_text, ' ') AS trimmed,
        CASE
            WHEN regexp_full_match(trimmed, '\d\d\.\d\d\.\d{4} \d\d:\d\d:\d\d')
                THEN try_strptime(trimmed, '%d.%m.%Y %H:%M:%S')
            WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(trimmed, '%Y-%m-%d %H:%M:%S')
        END AS reading
    FROM (SELECT changed_at AS raw_text FROM status_changes UNION SELECT auth_at FROM crm_cases)
)
