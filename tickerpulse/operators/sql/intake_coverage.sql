-- A message without a date counts for the latest date among all smaller ids.
WITH m AS (
    SELECT DISTINCT * FROM messages
), d AS (
    SELECT *, COALESCE(CAST(message_date AS DATE), MAX(CAST(message_date AS DATE))
                       OVER (ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS date
    FROM m
)
SELECT date, COUNT(*) AS messages, COUNT(*) FILTER (status IS NULL) AS pending, COUNT(status) / COUNT(*) AS coverage,
       MEDIAN((epoch_us(updated_date) - epoch_us(message_date)) / 3.6e9) AS median_delay
FROM d WHERE date IS NOT NULL GROUP BY date
