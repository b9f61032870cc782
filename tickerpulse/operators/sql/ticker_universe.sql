SELECT ticker, MIN(symbol_id) AS symbol_id FROM symbols
WHERE exchange = 'usotc' AND price_data_available GROUP BY ticker
