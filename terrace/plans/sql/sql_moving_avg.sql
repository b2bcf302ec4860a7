SELECT date, ticker, close,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7d,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ASC NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30d,
       avg(close) OVER (PARTITION BY ticker ORDER BY date ASC NULLS FIRST ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS ma_90d
FROM @silver_quotes@ AS s
