-- One bar per key by preference; landed_at is the earliest among identical copies.
WITH f AS (
    SELECT date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           volume, ticker, landed_at
    FROM price_feed
), c AS (
    SELECT date, open, high, low, close, volume, ticker, MIN(landed_at) AS landed_at FROM f GROUP BY ALL
)
SELECT * FROM c
QUALIFY ROW_NUMBER() OVER (PARTITION BY ticker, date ORDER BY volume DESC NULLS LAST, open DESC NULLS LAST,
        high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST) = 1
