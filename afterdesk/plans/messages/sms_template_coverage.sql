SELECT regexp_replace(text, '[0-9]+', '#', 'g') AS template, count(*) AS messages,
    count(*) FILTER (length(card_digits) = 4) AS with_card_digits, count(operation_at) AS with_time,
    min(created_at) AS first_sent, max(created_at) AS last_sent
FROM parsed_messages
GROUP BY ALL
