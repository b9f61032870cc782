SELECT DISTINCT date, open, high, low, close, volume, ticker FROM price_feed
