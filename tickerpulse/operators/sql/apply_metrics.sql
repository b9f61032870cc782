-- Scoped keys take metrics recomputed over the scope rows only; other kept bars keep their stored metrics.
WITH c AS (
    SELECT CAST(MIN(date) - INTERVAL 12 DAY AS DATE) AS cutoff FROM price_history
    WHERE one_wk_avg IS NULL AND ticker IN (SELECT ticker FROM price_history WHERE one_wk_avg IS NOT NULL)
), b AS (
    SELECT h.*, (h.ticker NOT IN (SELECT ticker FROM price_history WHERE one_wk_avg IS NOT NULL)
                 OR COALESCE(h.date > c.cutoff, FALSE)) AS in_scope
    FROM price_history h, c
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1
)
SELECT date, open, high, low, close, volume, ticker, ohlc, dollar_volume,
    AVG(ohlc) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS one_wk_avg,
    AVG(ohlc) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING) AS two_wk_avg,
    AVG(dollar_volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING) AS two_wk_vol
FROM b WHERE in_scope
UNION ALL
SELECT date, open, high, low, close, volume, ticker, ohlc, dollar_volume, one_wk_avg, two_wk_avg, two_wk_vol
FROM b WHERE NOT in_scope
