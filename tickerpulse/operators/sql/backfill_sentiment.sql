WITH t AS (SELECT DISTINCT message_id, text FROM message_texts),
tok AS (SELECT message_id, lower(unnest(regexp_extract_all(nfc_normalize(text), '\p{L}+'))) AS word FROM t),
s AS (SELECT message_id, AVG(polarity) AS p, AVG(subjectivity) AS q FROM tok JOIN lexicon USING (word) GROUP BY 1),
sc AS (SELECT t.message_id, COALESCE(s.p, 0.0) AS p, COALESCE(s.q, 0.0) AS q
       FROM (SELECT DISTINCT message_id FROM t) t LEFT JOIN s USING (message_id)),
m AS (SELECT DISTINCT * FROM messages)
SELECT m.message_id, m.status, m.board_code, m.message_date,
       CASE WHEN m.status = 'Active' AND sc.message_id IS NOT NULL AND m.sentiment_polarity IS NULL THEN sc.p
            ELSE m.sentiment_polarity END AS sentiment_polarity,
       CASE WHEN m.status = 'Active' AND sc.message_id IS NOT NULL AND m.sentiment_subjectivity IS NULL THEN sc.q
            ELSE m.sentiment_subjectivity END AS sentiment_subjectivity,
       m.updated_date
FROM m LEFT JOIN sc USING (message_id)
