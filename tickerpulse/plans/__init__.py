"""Compositions of operators: features and label, training table, price load, message intake, tickers."""
