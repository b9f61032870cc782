SELECT CAST(MIN(date) - INTERVAL 12 DAY AS DATE) AS cutoff FROM price_history
WHERE one_wk_avg IS NULL AND ticker IN (SELECT ticker FROM price_history WHERE one_wk_avg IS NOT NULL)
