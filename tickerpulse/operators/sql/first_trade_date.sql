SELECT ticker, MIN(date) AS first_date FROM price_history GROUP BY ticker
