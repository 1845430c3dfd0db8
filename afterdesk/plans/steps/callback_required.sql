SELECT *,
    CASE WHEN regexp_full_match(comment[15:19], ' *[0-9]+:[0-9]+ *') THEN
        TRY_CAST(split_part(comment[15:19], ':', 1) AS INTEGER) * 60
            + TRY_CAST(split_part(comment[15:19], ':', 2) AS INTEGER)
    END AS promised_minute
FROM cleaned_blocks
WHERE starts_with(comment, 'Перезвонить')
