-- Both capped ramps and the label for every kept bar.
WITH b AS (
    SELECT * FROM price_history
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1
), r AS (
    SELECT ticker, date,
        CASE WHEN one_wk_avg IS NULL OR ohlc IS NULL THEN NULL WHEN one_wk_avg > 5 * ohlc THEN 1.0
             WHEN one_wk_avg < ohlc THEN 0.0 WHEN ohlc = 0 THEN NULL
             ELSE (one_wk_avg - ohlc) / (4 * ohlc) END AS one_wk_ramp,
        CASE WHEN two_wk_avg IS NULL OR ohlc IS NULL THEN NULL WHEN two_wk_avg > 3 * ohlc THEN 1.0
             WHEN two_wk_avg < ohlc THEN 0.0 WHEN ohlc = 0 THEN NULL
             ELSE (two_wk_avg - ohlc) / (2 * ohlc) END AS two_wk_ramp
    FROM b
)
SELECT ticker, date, one_wk_ramp, two_wk_ramp, one_wk_ramp + two_wk_ramp / 2 AS target FROM r
