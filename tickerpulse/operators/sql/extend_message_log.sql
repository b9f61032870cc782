WITH p AS (SELECT MAX(value_int) AS f FROM parameters WHERE name = 'max_post_number'),
a AS (SELECT message_id FROM probes WHERE status = 'Active'),
n AS (SELECT COALESCE(
    (SELECT MAX(message_id) FROM a, p WHERE message_id >= f + 10000 AND message_id < f + 20000),
    (SELECT MAX(message_id) FROM a, p WHERE message_id >= f + 1000 AND message_id < f + 2000),
    (SELECT MAX(message_id) FROM a, p WHERE message_id >= f + 100 AND message_id < f + 200),
    (SELECT f FROM p)) AS frontier),
m AS (SELECT COALESCE(MAX(message_id), 0) AS top FROM messages)
SELECT * FROM messages
UNION ALL
SELECT CAST(range AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL
FROM m, n, range(m.top + 1, LEAST(n.frontier, m.top + 10000) + 1)
