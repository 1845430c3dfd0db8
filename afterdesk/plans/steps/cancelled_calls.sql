SELECT * FROM exclude_phone_prefix WHERE failed = 1 AND cancelled = 1
