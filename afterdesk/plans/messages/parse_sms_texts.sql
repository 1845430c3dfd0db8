SELECT phone, created_at, card_digits, time_text, operation_at FROM parsed_messages
