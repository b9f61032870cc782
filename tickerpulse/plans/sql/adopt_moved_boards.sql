-- Chains are followed backwards from the addresses that do not redirect, so loops are never entered.
WITH RECURSIVE l AS (
    SELECT url, target FROM redirects
    QUALIFY ROW_NUMBER() OVER (PARTITION BY url ORDER BY seen_at DESC, redirect_id DESC) = 1
), c AS (
    SELECT url, target AS final_url, CAST(1 AS BIGINT) AS hops FROM l WHERE target NOT IN (SELECT url FROM l)
    UNION ALL
    SELECT l.url, c.final_url, c.hops + 1 FROM l JOIN c ON l.target = c.url
), h AS (
    SELECT c.url, s.exchange, s.ticker, s.price_data_available
    FROM c JOIN symbols s ON c.final_url = 'https://boards.example.net/' || s.board_code WHERE s.ticker IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY c.url ORDER BY s.symbol_id) = 1
), n AS (
    SELECT m.board_code, string_split(m.board_code, '-') AS parts, h.*
    FROM (SELECT DISTINCT board_code FROM messages WHERE board_code <> '') m JOIN h ON h.url = 'https://boards.example.net/' || m.board_code
    WHERE m.board_code NOT IN (SELECT board_code FROM symbols)
)
SELECT s.symbol_id, s.symbol, s.name, s.board_code, s.board_id, s.status,
       CASE WHEN s.ticker IS NULL AND h.url IS NOT NULL THEN h.exchange ELSE s.exchange END AS exchange,
       COALESCE(s.ticker, h.ticker) AS ticker, s.price_data_available, s.created_date,
       CASE WHEN s.ticker IS NULL AND h.url IS NOT NULL THEN TIMESTAMP '2024-07-01 00:00:00' ELSE s.modified_date END AS modified_date
FROM symbols s LEFT JOIN h ON h.url = 'https://boards.example.net/' || s.board_code
UNION ALL
SELECT (SELECT COALESCE(MAX(symbol_id), 0) FROM symbols) + ROW_NUMBER() OVER (ORDER BY board_code),
       CASE WHEN len(parts) >= 2 THEN parts[-2] END,
       CASE WHEN len(parts) >= 2 THEN replace(replace(board_code, '-' || parts[-2] || '-' || parts[-1], ''), '-', ' ') END,
       board_code, CASE WHEN len(parts) >= 2 THEN parts[-1] END, 'active', exchange, ticker, price_data_available,
       TIMESTAMP '2024-07-01 00:00:00', TIMESTAMP '2024-07-01 00:00:00'
FROM n
