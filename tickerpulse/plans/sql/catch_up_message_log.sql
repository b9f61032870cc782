-- The frontier moved by the probes until it stops moving; placeholders for every id up to it.
WITH RECURSIVE a AS (
    SELECT message_id FROM probes WHERE status = 'Active'
), f(frontier, step) AS (
    SELECT (SELECT MAX(value_int) FROM parameters WHERE name = 'max_post_number'), 0
    UNION ALL
    SELECT COALESCE(
        (SELECT MAX(message_id) FROM a WHERE message_id >= frontier + 10000 AND message_id < frontier + 20000),
        (SELECT MAX(message_id) FROM a WHERE message_id >= frontier + 1000 AND message_id < frontier + 2000),
        (SELECT MAX(message_id) FROM a WHERE message_id >= frontier + 100 AND message_id < frontier + 200),
        frontier), step + 1
    FROM f WHERE step < 1000
), last AS (SELECT MAX(frontier) AS frontier FROM f),
m AS (SELECT COALESCE(MAX(message_id), 0) AS top FROM messages)
SELECT * FROM messages
UNION ALL
SELECT CAST(range AS BIGINT), NULL, NULL, NULL, NULL, NULL, NULL
FROM m, last, range(m.top + 1, last.frontier + 1)
