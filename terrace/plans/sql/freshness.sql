SELECT ticker, max(date) AS latest_date, CAST(DATE '2026-01-01' - max(date) AS INTEGER) AS age_days
FROM @silver_quotes@ AS s
WHERE date IS NOT NULL
GROUP BY ticker
