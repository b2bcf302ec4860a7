SELECT date, ticker, open, close, (close - open) / nullif(open, 0) AS intraday_return
FROM @silver_quotes@ AS s
