SELECT 'tickers' AS metric, count(DISTINCT ticker) AS value FROM @silver_quotes@ AS s
UNION ALL
SELECT 'companies' AS metric, count(DISTINCT ticker) AS value FROM @silver_esg@ AS s
UNION ALL
SELECT 'countries' AS metric, count(DISTINCT country) AS value FROM @silver_energy@ AS s
