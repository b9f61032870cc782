-- One row per fault and item.
WITH b AS (
    SELECT * FROM price_history
    QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
            high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1
), n AS (
    SELECT ticker, date, one_wk_avg AS a, two_wk_avg AS b, two_wk_vol AS c, x.*
    FROM (SELECT ticker, date, one_wk_avg, two_wk_avg, two_wk_vol, struct_pack(
        one := AVG(ohlc) OVER (w ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING),
        two := AVG(ohlc) OVER (w ROWS BETWEEN 1 FOLLOWING AND 10 FOLLOWING),
        vol := AVG(dollar_volume) OVER (w ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING)) AS x
        FROM b WINDOW w AS (PARTITION BY ticker ORDER BY date))
)
SELECT DISTINCT 'unregistered board' AS fault, board_code AS item FROM messages
WHERE board_code IS NOT NULL AND board_code NOT IN (SELECT board_code FROM symbols)
UNION ALL
SELECT DISTINCT 'stuck message', CAST(message_id AS VARCHAR) FROM messages
WHERE status IS NULL AND message_id < (SELECT MAX(message_id) FROM messages WHERE status IS NOT NULL)
UNION ALL
SELECT 'repeated bar', ticker || '|' || strftime(date, '%Y-%m-%d') FROM price_history GROUP BY ticker, date HAVING COUNT(*) > 1
UNION ALL
SELECT 'stale metrics', ticker || '|' || strftime(date, '%Y-%m-%d') FROM n
WHERE (a IS NULL) <> (one IS NULL) OR (b IS NULL) <> (two IS NULL) OR (c IS NULL) <> (vol IS NULL)
   OR abs(a - one) > 0.001 * abs(one) OR abs(b - two) > 0.001 * abs(two) OR abs(c - vol) > 0.001 * abs(vol)
UNION ALL
SELECT DISTINCT 'missing prices', ticker FROM symbols
WHERE exchange = 'usotc' AND price_data_available AND ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM price_history)
