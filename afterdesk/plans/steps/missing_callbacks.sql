SELECT * EXCLUDE (done) FROM judged_callbacks
QUALIFY NOT bool_or(done) OVER (PARTITION BY operation_id)
