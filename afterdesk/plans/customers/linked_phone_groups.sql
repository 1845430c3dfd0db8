WITH RECURSIVE reached (phone, origin) AS (
    SELECT node, node FROM phone_links
    UNION
    SELECT l.neighbour, r.origin FROM reached r JOIN phone_links l ON l.node = r.phone
    WHERE r.origin < l.neighbour
), members AS (
    SELECT phone, min(origin) AS group_phone FROM reached GROUP BY phone
), totals AS (
    SELECT group_phone, count(DISTINCT phone) AS group_size,
        count(DISTINCT operation_id) AS group_operations
    FROM members LEFT JOIN cleaned_blocks USING (phone)
    GROUP BY group_phone
)
SELECT * FROM members JOIN totals USING (group_phone)
