WITH c AS (
    SELECT CAST(MIN(date) - INTERVAL 12 DAY AS DATE) AS cutoff FROM price_history
    WHERE one_wk_avg IS NULL AND ticker IN (SELECT ticker FROM price_history WHERE one_wk_avg IS NOT NULL)
)
SELECT h.* FROM price_history h, c
WHERE h.ticker NOT IN (SELECT ticker FROM price_history WHERE one_wk_avg IS NOT NULL)
   OR (c.cutoff IS NOT NULL AND h.date > c.cutoff)
