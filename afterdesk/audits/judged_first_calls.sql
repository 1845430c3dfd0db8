-- Each block that demands a first call, and whether it got one itself.
SELECT b.*, EXISTS (
    SELECT 1 FROM exclude_phone_prefix c
    WHERE c.phone IS NOT DISTINCT FROM b.phone AND c.agent IS NOT DISTINCT FROM b.agent
        AND c.started_at BETWEEN b.blocked_at AND b.call_deadline
) AS done
FROM first_call_required b
