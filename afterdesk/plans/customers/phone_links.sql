-- Each pair of whole phones that some block ties together, in both directions.
SELECT DISTINCT unnest([phone, extra_phone]) AS node, unnest([extra_phone, phone]) AS neighbour
FROM cleaned_blocks
WHERE regexp_full_match(phone, '[0-9]{10}') AND regexp_full_match(extra_phone, '[0-9]{10}')
    AND phone <> extra_phone
