SELECT ticker, count(*) AS quote_rows FROM quotes WHERE ticker IS NOT NULL GROUP BY ticker
