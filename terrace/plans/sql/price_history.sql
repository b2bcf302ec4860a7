SELECT date, ticker, close
FROM @silver_quotes@ AS s
WHERE date IS NOT NULL AND date BETWEEN DATE '2014-01-01' AND DATE '2025-12-31'
