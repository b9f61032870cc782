SELECT symbol_id, symbol, name, board_code, board_id, status, exchange, ticker,
       CASE WHEN ticker IN (SELECT ticker FROM price_failures) THEN FALSE ELSE price_data_available END
           AS price_data_available,
       created_date, modified_date
FROM symbols
