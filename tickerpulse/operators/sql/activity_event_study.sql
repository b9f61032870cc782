-- Shared steps: distinct usotc activity per ticker-day with rank, one kept bar per key, the eligible label.
WITH m AS (
    SELECT DISTINCT message_id, board_code, message_date, sentiment_polarity, sentiment_subjectivity
    FROM messages WHERE board_code IS NOT NULL AND message_date IS NOT NULL
), s AS (
    SELECT board_code, ticker FROM symbols WHERE exchange = 'usotc' AND ticker IS NOT NULL
), d AS (
    SELECT s.ticker, CAST(m.message_date AS DATE) AS date,
           AVG(m.sentiment_polarity) AS sentiment_polarity, AVG(m.sentiment_subjectivity) AS sentiment_subjectivity,
           COUNT(*) AS posts, RANK() OVER (PARTITION BY CAST(m.message_date AS DATE) ORDER BY COUNT(*) DESC) AS daily_ranking
    FROM m JOIN s USING (board_code) GROUP BY 1, 2
), b AS (
    SELECT * FROM price_history
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1
), bv AS (
    SELECT b.date, b.ticker, COALESCE(d.sentiment_polarity, 0.0) AS sentiment_polarity,
           COALESCE(d.sentiment_subjectivity, 0.0) AS sentiment_subjectivity, CAST(COALESCE(d.posts, 0) AS BIGINT) AS posts,
           CAST(d.daily_ranking AS BIGINT) AS daily_ranking, b.ohlc, b.dollar_volume, b.one_wk_avg, b.two_wk_avg, b.two_wk_vol
    FROM b LEFT JOIN d USING (ticker, date)
), fd AS (
    SELECT ticker, MIN(date) AS first_date FROM price_history GROUP BY ticker
), tv AS (
    SELECT bv.ticker, bv.date, fd.first_date, bv.ohlc, bv.two_wk_avg, bv.two_wk_vol,
        CASE WHEN one_wk_avg > 5 * ohlc THEN 1.0 WHEN one_wk_avg < ohlc THEN 0.0 ELSE (one_wk_avg - ohlc) / (4 * ohlc) END
        + CASE WHEN two_wk_avg > 3 * ohlc THEN 1.0 WHEN two_wk_avg < ohlc THEN 0.0 ELSE (two_wk_avg - ohlc) / (2 * ohlc) END / 2
        AS target
    FROM bv JOIN fd USING (ticker)
    WHERE bv.date > fd.first_date + 60 AND bv.ohlc > 0 AND bv.two_wk_avg > 0.00015 AND bv.two_wk_vol > 500
), bd AS (
    SELECT CAST(ROW_NUMBER() OVER (ORDER BY bv.date, bv.ticker) AS BIGINT) AS idx, bv.*, tv.target
    FROM bv LEFT JOIN tv USING (ticker, date)
), r AS (
    SELECT *, ROW_NUMBER() OVER w AS i, SUM(posts) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS before
    FROM bv WINDOW w AS (PARTITION BY ticker ORDER BY date)
), e AS (
    SELECT * FROM r WHERE i > 20 AND ohlc > 0 AND posts >= 3 AND posts > 3 * before / 20
), o AS (
    SELECT CAST(unnest(range(-5, 11)) AS INTEGER) AS day_offset
), t AS (
    SELECT o.day_offset, r.ohlc / e.ohlc AS ratio, r.ohlc > e.ohlc AS up, r.posts
    FROM e CROSS JOIN o JOIN r ON r.ticker = e.ticker AND r.i = e.i + o.day_offset WHERE r.ohlc > 0
)
SELECT o.day_offset, COUNT(t.ratio) AS bars, AVG(t.ratio) AS price_ratio, AVG(CAST(t.up AS INTEGER)) AS up_share, AVG(t.posts) AS mean_posts
FROM o LEFT JOIN t USING (day_offset) GROUP BY 1
