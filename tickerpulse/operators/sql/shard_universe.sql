SELECT ticker, MIN(symbol_id) AS symbol_id, CAST(((MIN(symbol_id) % 4) + 4) % 4 AS INTEGER) AS shard FROM symbols
WHERE exchange = 'usotc' AND price_data_available GROUP BY ticker
