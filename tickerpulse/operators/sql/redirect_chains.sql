-- Chains are followed backwards from the addresses that do not redirect, so loops are never entered.
WITH RECURSIVE l AS (
    SELECT url, target FROM redirects
    QUALIFY ROW_NUMBER() OVER (PARTITION BY url ORDER BY seen_at DESC, redirect_id DESC) = 1
), c AS (
    SELECT url, target AS final_url, CAST(1 AS BIGINT) AS hops FROM l WHERE target NOT IN (SELECT url FROM l)
    UNION ALL
    SELECT l.url, c.final_url, c.hops + 1 FROM l JOIN c ON l.target = c.url
)
SELECT url, c.final_url, c.hops FROM l LEFT JOIN c USING (url)
