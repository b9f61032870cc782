SELECT * FROM price_history WHERE ticker IN (SELECT ticker FROM price_history WHERE one_wk_avg IS NOT NULL)
