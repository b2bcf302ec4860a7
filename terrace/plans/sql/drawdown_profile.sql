WITH s AS (
    SELECT date, ticker, close, max(close) OVER (PARTITION BY ticker ORDER BY date) AS high
    FROM @silver_quotes@ AS q WHERE date IS NOT NULL AND close > 0
), d AS (
    SELECT *, (high - close) / high * 100 AS fall FROM s
), t AS (
    SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, date) = 1
)
SELECT t.ticker, t.fall AS max_drawdown_pct,
       max(s.date) FILTER (WHERE t.fall > 0 AND s.date < t.date AND s.close = t.high) AS peak_date,
       CASE WHEN t.fall > 0 THEN t.date END AS trough_date,
       min(s.date) FILTER (WHERE t.fall > 0 AND s.date > t.date AND s.close >= t.high) AS recovery_date,
       arg_max((s.high - s.close) / s.high * 100, s.date) AS current_drawdown_pct
FROM t JOIN s ON s.ticker = t.ticker
GROUP BY t.ticker, t.fall, t.date
