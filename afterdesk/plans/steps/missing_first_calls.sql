SELECT * EXCLUDE (done) FROM judged_first_calls
QUALIFY NOT bool_or(done) OVER (PARTITION BY operation_id)
