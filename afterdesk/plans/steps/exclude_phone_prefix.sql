SELECT * REPLACE (right(c.phone, 10) AS phone, substr(c.agent, 5) AS agent)
FROM call_attempts c
WHERE left(c.phone, 2) IS DISTINCT FROM '48'
