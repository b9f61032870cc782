SELECT board_code, created_date,
       CAST(ROW_NUMBER() OVER (ORDER BY created_date DESC NULLS FIRST, board_code) AS BIGINT) AS position
FROM symbols WHERE ticker IS NULL
