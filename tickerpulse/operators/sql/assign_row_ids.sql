-- 1-based position of each distinct key ordered by date, then ticker.
SELECT ticker, date, CAST(ROW_NUMBER() OVER (ORDER BY date, ticker) AS BIGINT) AS idx
FROM (SELECT DISTINCT ticker, date FROM price_history)
