WITH b AS (
    SELECT * FROM price_history
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1
)
SELECT date, open, high, low, close, volume, ticker, ohlc, dollar_volume,
    AVG(ohlc) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS one_wk_avg,
    AVG(ohlc) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS two_wk_avg,
    AVG(dollar_volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING) AS two_wk_vol
FROM b
