WITH m AS (SELECT COALESCE(MAX(message_id), 0) AS top FROM messages),
p AS (SELECT MAX(value_int) AS f FROM parameters WHERE name = 'max_post_number')
SELECT CAST(range AS BIGINT) AS message_id
FROM m, p, range(m.top + 1, LEAST(p.f, m.top + 10000) + 1)
