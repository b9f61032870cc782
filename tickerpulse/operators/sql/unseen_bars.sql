SELECT f.* FROM price_feed f
WHERE NOT EXISTS (SELECT 1 FROM price_history h WHERE h.ticker = f.ticker AND h.date = f.date)
