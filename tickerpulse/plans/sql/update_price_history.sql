-- New universe bars after each ticker's last stored date and before as_of (all bars of new tickers),
-- one per key, appended to the kept stored bars; metrics recomputed per ticker.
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
)
SELECT * FROM ph
