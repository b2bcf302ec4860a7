WITH bad AS (
    SELECT count(*) FILTER (WHERE date IS NOT NULL AND NOT coalesce(
               regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(date AS DATE) IS NOT NULL, false)) AS d
    FROM quotes
)
SELECT 'date' AS column_name, 'date' AS expected_type, 'string' AS actual_type, 'mistyped' AS status, d AS bad_values FROM bad
UNION ALL SELECT 'ticker', 'string', 'string', 'ok', 0
UNION ALL SELECT 'open', 'double', 'double', 'ok', 0
UNION ALL SELECT 'high', 'double', 'double', 'ok', 0
UNION ALL SELECT 'low', 'double', 'double', 'ok', 0
UNION ALL SELECT 'close', 'double', 'double', 'ok', 0
UNION ALL SELECT 'volume', 'bigint', 'bigint', 'ok', 0
UNION ALL SELECT 'feed', NULL, 'string', 'unexpected', NULL
UNION ALL SELECT 'batch_id', NULL, 'bigint', 'unexpected', NULL
UNION ALL SELECT 'received_at', NULL, 'timestamp', 'unexpected', NULL
