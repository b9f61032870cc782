-- The price load, then the ticker-day table and the flagged training table over the new prices.
WITH landing AS (SELECT MAX(value_date) AS as_of FROM parameters WHERE name = 'price_as_of'),
u AS (SELECT DISTINCT ticker FROM symbols WHERE exchange = 'usotc' AND price_data_available AND ticker IS NOT NULL),
f AS (
    SELECT date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume, ticker
    FROM price_feed WHERE ticker IN (SELECT ticker FROM u)
),
l AS (SELECT ticker, MAX(date) AS last_date FROM price_history GROUP BY ticker),
n AS (
    SELECT f.* FROM f LEFT JOIN l USING (ticker), landing
    WHERE (l.last_date IS NULL OR (f.date > l.last_date AND f.date < landing.as_of))
      AND NOT EXISTS (SELECT 1 FROM price_history h WHERE h.ticker = f.ticker AND h.date = f.date)
),
nk AS (
    SELECT date, open, high, low, close, volume, ticker, (open + high + low + close) / 4 AS ohlc,
           (open + high + low + close) * volume / 4 AS dollar_volume
    FROM n
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1
),
hk AS (
    SELECT date, open, high, low, close, volume, ticker, ohlc, dollar_volume FROM price_history
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1
),
a AS (SELECT * FROM hk UNION ALL SELECT * FROM nk),
ph AS (
    SELECT date, open, high, low, close, volume, ticker, ohlc, dollar_volume,
        AVG(ohlc) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS one_wk_avg,
        AVG(ohlc) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS two_wk_avg,
        AVG(dollar_volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING) AS two_wk_vol
    FROM a
),
m AS (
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
    SELECT * FROM ph
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1
), bv AS (
    SELECT b.date, b.ticker, COALESCE(d.sentiment_polarity, 0.0) AS sentiment_polarity,
           COALESCE(d.sentiment_subjectivity, 0.0) AS sentiment_subjectivity, CAST(COALESCE(d.posts, 0) AS BIGINT) AS posts,
           CAST(d.daily_ranking AS BIGINT) AS daily_ranking, b.ohlc, b.dollar_volume, b.one_wk_avg, b.two_wk_avg, b.two_wk_vol
    FROM b LEFT JOIN d USING (ticker, date)
), fd AS (
    SELECT ticker, MIN(date) AS first_date FROM ph GROUP BY ticker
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
), h AS (
    SELECT bd.*,
        CAST(('0x' || substr(md5('42|a|' || ticker || '|' || strftime(date, '%Y-%m-%d')), 1, 8)) AS BIGINT) < 0.75 * 4294967296 AS in_outer,
        CAST(('0x' || substr(md5('42|b|' || ticker || '|' || strftime(date, '%Y-%m-%d')), 1, 8)) AS BIGINT) < 0.75 * 4294967296 AS in_b
    FROM bd WHERE target IS NOT NULL
)
SELECT ticker, date, ohlc, dollar_volume, posts, sentiment_polarity, sentiment_subjectivity, daily_ranking, target,
       in_outer AS working_train, NOT in_outer AS working_validation,
       in_outer AND in_b AS model_development_train, NOT (in_outer AND in_b) AS model_development_test
FROM h
