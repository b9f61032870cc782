WITH l AS (SELECT ticker, MAX(date) AS last_date FROM price_history GROUP BY ticker),
a AS (SELECT value_date AS as_of FROM parameters WHERE name = 'price_as_of')
SELECT f.* FROM price_feed f LEFT JOIN l USING (ticker)
WHERE l.last_date IS NULL OR (f.date > l.last_date AND f.date < (SELECT as_of FROM a))
