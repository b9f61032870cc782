SELECT CAST(COALESCE(MAX(message_id), 0) AS BIGINT) AS max_id FROM messages
