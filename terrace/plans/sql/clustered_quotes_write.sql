WITH ma AS (
    SELECT date, ticker, close, volume,
           round(CAST(CAST(avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE AS ma_7d,
           round(CAST(CAST(avg(close) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE AS ma_30d,
           round(CAST(CAST(avg(close) OVER (w ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE AS ma_90d,
           CAST(round(CAST(CAST(avg(volume) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS VARCHAR) AS DECIMAL(38,17)), 0) AS BIGINT) AS volume_7d_avg
    FROM @silver_quotes@ AS s
    WHERE date IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT date, ticker, close, volume, ma_7d, ma_30d, ma_90d, volume_7d_avg,
       coalesce(ma_7d > ma_30d AND lag(ma_7d) OVER w <= lag(ma_30d) OVER w, false) AS golden_cross
FROM ma
WINDOW w AS (PARTITION BY ticker ORDER BY date)
