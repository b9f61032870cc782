-- Stored bars take prices and volume of the latest complete copy landed after their day; then all metrics are computed anew.
WITH b AS (
    SELECT * FROM price_history
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1
), c AS (
    SELECT * FROM price_feed
    WHERE NOT isnan(open) AND NOT isnan(high) AND NOT isnan(low) AND NOT isnan(close) AND volume IS NOT NULL
      AND CAST(landed_at AS DATE) > date
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, volume DESC, open DESC, high DESC, low DESC,
            close DESC) = 1
), n AS (
    SELECT b.date, COALESCE(c.open, b.open) AS open, COALESCE(c.high, b.high) AS high, COALESCE(c.low, b.low) AS low,
           COALESCE(c.close, b.close) AS close, COALESCE(c.volume, b.volume) AS volume, b.ticker,
           COALESCE((c.open + c.high + c.low + c.close) / 4, b.ohlc) AS ohlc,
           COALESCE((c.open + c.high + c.low + c.close) / 4 * c.volume, b.dollar_volume) AS dollar_volume
    FROM b LEFT JOIN c USING (ticker, date)
)
SELECT *, AVG(ohlc) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS one_wk_avg,
       AVG(ohlc) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS two_wk_avg,
       AVG(dollar_volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING) AS two_wk_vol
FROM n
