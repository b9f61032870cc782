SELECT DISTINCT ticker FROM price_history WHERE one_wk_avg IS NOT NULL
