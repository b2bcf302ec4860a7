WITH s AS (
    SELECT date, ticker, close, daily_return FROM @silver_quotes@ AS q WHERE date IS NOT NULL
), m AS (
    SELECT *,
           CASE WHEN row_number() OVER w >= 7 THEN avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS ma_7,
           CASE WHEN row_number() OVER w >= 30 THEN avg(close) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS ma_30,
           CASE WHEN row_number() OVER w >= 90 THEN avg(close) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) END AS ma_90,
           CASE WHEN row_number() OVER w > 30 THEN stddev_samp(daily_return) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS vol
    FROM s WINDOW w AS (PARTITION BY ticker ORDER BY date)
), p AS (
    SELECT *, lag(close) OVER w AS p_close, lag(ma_7) OVER w AS p_ma_7, lag(ma_30) OVER w AS p_ma_30,
           lag(ma_90) OVER w AS p_ma_90, lag(vol) OVER w AS p_vol
    FROM m WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, 'golden_cross' AS alert, ma_7 AS value, ma_30 AS threshold FROM p
WHERE ma_7 - ma_30 > 0 AND p_ma_7 - p_ma_30 <= 0
UNION ALL
SELECT date, ticker, 'close_above_ma_90d', close, ma_90 FROM p WHERE close - ma_90 > 0 AND p_close - p_ma_90 <= 0
UNION ALL
SELECT date, ticker, 'close_below_ma_90d', close, ma_90 FROM p WHERE ma_90 - close > 0 AND p_ma_90 - p_close <= 0
UNION ALL
SELECT date, ticker, 'large_move', daily_return, 10.0 FROM p WHERE abs(daily_return) >= 10.0
UNION ALL
SELECT date, ticker, 'high_volatility', vol, 4.0 FROM p WHERE vol >= 4.0 AND (p_vol < 4.0 OR p_vol IS NULL)
