SELECT * FROM cleaned_blocks WHERE handled_at > blocked_at + INTERVAL 30 MINUTE
