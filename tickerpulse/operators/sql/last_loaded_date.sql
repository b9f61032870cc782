SELECT ticker, MAX(date) AS last_date FROM price_history GROUP BY ticker
