WITH RECURSIVE reached (phone, hops, fraud_phone) USING KEY (phone) AS (
    SELECT DISTINCT right(phone, 10), 0, right(phone, 10)
    FROM crm_cases
    WHERE fraud_flag = 'ДА' AND regexp_full_match(right(phone, 10), '[0-9]{10}')
    UNION ALL
    SELECT l.neighbour, min(r.hops) + 1, min(r.fraud_phone)
    FROM reached r JOIN phone_links l ON l.node = r.phone
    ANTI JOIN recurring.reached seen ON seen.phone = l.neighbour
    GROUP BY l.neighbour
)
SELECT * FROM reached
