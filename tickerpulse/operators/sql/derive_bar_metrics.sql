-- NaN prices count as null.
WITH f AS (
    SELECT date, ticker, volume, landed_at,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS o, CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS l, CASE WHEN isnan(close) THEN NULL ELSE close END AS c
    FROM price_feed
)
SELECT date, ticker, volume, landed_at, (o + h + l + c) / 4 AS ohlc, (o + h + l + c) * volume / 4 AS dollar_volume FROM f
