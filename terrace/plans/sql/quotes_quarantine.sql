WITH f AS (
    SELECT *, list_filter([
               CASE WHEN NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                      AND try_cast(date AS DATE) IS NOT NULL, false) THEN 'date' END,
               CASE WHEN close IS NULL OR isnan(close) THEN 'close' END,
               CASE WHEN volume IS NULL THEN 'volume' END], lambda x: x IS NOT NULL) AS failed_columns
    FROM quotes
)
SELECT date, ticker, open, high, low, close, volume, feed, batch_id, received_at, failed_columns
FROM f WHERE len(failed_columns) > 0
