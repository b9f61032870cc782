-- Payloads typed from their JSON values; the newest usable payload per id (latest fetched_at, then greatest text).
WITH p AS (
    SELECT message_id, fetched_at, payload,
           COALESCE(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT', FALSE) AS is_obj
    FROM payloads
), q AS (
    SELECT *, CASE WHEN is_obj THEN payload END AS j FROM p
), v AS (
    SELECT message_id, fetched_at, payload, is_obj, j,
        json_type(j, '$.status') IS NOT NULL AS has_status,
        json_type(j, '$.board_code') IS NOT NULL AS has_board_code,
        json_type(j, '$.message_date') IS NOT NULL AS has_message_date,
        json_type(j, '$.sentiment_polarity') IS NOT NULL AS has_sentiment_polarity,
        json_type(j, '$.sentiment_subjectivity') IS NOT NULL AS has_sentiment_subjectivity,
        CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j->>'$.status' END AS status,
        CASE WHEN json_type(j, '$.board_code') = 'VARCHAR' THEN j->>'$.board_code' END AS board_code,
        CASE WHEN json_type(j, '$.message_date') = 'VARCHAR'
              AND regexp_matches(j->>'$.message_date', '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
             THEN TRY_CAST(j->>'$.message_date' AS TIMESTAMP) END AS message_date,
        CASE WHEN json_type(j, '$.sentiment_polarity') = 'VARCHAR' THEN TRY_CAST(j->>'$.sentiment_polarity' AS DOUBLE)
             WHEN json_type(j, '$.sentiment_polarity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(j->>'$.sentiment_polarity' AS DOUBLE) END AS sentiment_polarity,
        CASE WHEN json_type(j, '$.sentiment_subjectivity') = 'VARCHAR' THEN TRY_CAST(j->>'$.sentiment_subjectivity' AS DOUBLE)
             WHEN json_type(j, '$.sentiment_subjectivity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(j->>'$.sentiment_subjectivity' AS DOUBLE) END AS sentiment_subjectivity
    FROM q
), lp AS (
    SELECT * FROM v
    WHERE is_obj AND (has_status OR has_board_code OR has_message_date OR has_sentiment_polarity OR has_sentiment_subjectivity)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY message_id ORDER BY fetched_at DESC, payload DESC) = 1
)
SELECT message_id, fetched_at, payload FROM lp
