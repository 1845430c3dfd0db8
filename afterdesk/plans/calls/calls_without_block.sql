WITH cover AS (
    SELECT unnest([phone, extra_phone]) AS phone, blocked_at,
        coalesce(greatest(handled_at + INTERVAL 30 MINUTE, closed_at), 'infinity') AS cover_end
    FROM cleaned_blocks
)
SELECT src_order, c.phone, agent, started_at
FROM exclude_phone_prefix c
ANTI JOIN cover b ON b.phone = c.phone AND started_at BETWEEN blocked_at AND cover_end
WHERE c.phone IS NOT NULL AND started_at IS NOT NULL
