SELECT date, ticker, 'ma_7d' AS series, ma_7d AS value, close, golden_cross FROM @quotes_moving_avg@ AS g
UNION ALL
SELECT date, ticker, 'ma_30d' AS series, ma_30d AS value, close, golden_cross FROM @quotes_moving_avg@ AS g
UNION ALL
SELECT date, ticker, 'ma_90d' AS series, ma_90d AS value, close, golden_cross FROM @quotes_moving_avg@ AS g
