-- Longest stride first: the largest 'Active' probe id in [F + s, F + 2s), else F.
WITH p AS (SELECT MAX(value_int) AS f FROM parameters WHERE name = 'max_post_number'),
a AS (SELECT message_id FROM probes WHERE status = 'Active')
SELECT CAST(COALESCE(
    (SELECT MAX(message_id) FROM a, p WHERE message_id >= f + 10000 AND message_id < f + 20000),
    (SELECT MAX(message_id) FROM a, p WHERE message_id >= f + 1000 AND message_id < f + 2000),
    (SELECT MAX(message_id) FROM a, p WHERE message_id >= f + 100 AND message_id < f + 200),
    (SELECT f FROM p)) AS BIGINT) AS frontier
