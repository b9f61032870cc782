-- Mean lexicon scores over letter-run tokens (lower-cased), each occurrence counted; 0 when none match.
WITH t AS (SELECT DISTINCT message_id, text FROM message_texts),
tok AS (SELECT message_id, lower(unnest(regexp_extract_all(nfc_normalize(text), '\p{L}+'))) AS word FROM t),
s AS (SELECT message_id, AVG(polarity) AS p, AVG(subjectivity) AS q FROM tok JOIN lexicon USING (word) GROUP BY 1)
SELECT t.message_id, COALESCE(s.p, 0.0) AS polarity, COALESCE(s.q, 0.0) AS subjectivity
FROM (SELECT DISTINCT message_id FROM t) t LEFT JOIN s USING (message_id)
