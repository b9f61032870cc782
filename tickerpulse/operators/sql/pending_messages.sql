SELECT DISTINCT message_id FROM messages WHERE status IS NULL
