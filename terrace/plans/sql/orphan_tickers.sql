SELECT q.ticker, count(*) AS quote_rows
FROM quotes AS q
WHERE q.ticker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM esg_scores AS e WHERE e.ticker = q.ticker)
GROUP BY q.ticker
