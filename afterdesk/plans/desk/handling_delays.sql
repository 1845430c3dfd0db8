-- All blocks with the seconds that they waited for first handling.
SELECT *, (epoch_us(handled_at) - epoch_us(blocked_at)) / 1e6 AS delay FROM blocked_operations
