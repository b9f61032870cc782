-- Distinct messages whose board is listed on usotc, with the board's ticker.
SELECT DISTINCT m.message_id, s.ticker, m.status, m.message_date, m.sentiment_polarity, m.sentiment_subjectivity
FROM messages m JOIN symbols s ON m.board_code = s.board_code
WHERE s.exchange = 'usotc'
