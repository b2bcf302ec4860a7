WITH m AS (
    SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close
    FROM @silver_quotes@ AS s WHERE date IS NOT NULL AND close > 0 GROUP BY ALL
), r AS (
    SELECT m.ticker, m.month, (m.close / p.close - 1) * 100 AS r,
           coalesce((SELECT arg_max(e.risk_category, e.last_processing_date) FROM @silver_esg@ AS e
                     WHERE e.ticker = m.ticker AND e.last_processing_date < m.month), 'Unrated') AS risk_category
    FROM m JOIN m AS p ON p.ticker = m.ticker AND p.month = m.month - INTERVAL 1 MONTH
), g AS (
    SELECT month, risk_category, count(*) AS tickers, avg(r) AS return_pct FROM r GROUP BY ALL
)
SELECT *, 100 * (SELECT product(1 + h.return_pct / 100) FROM g AS h WHERE h.risk_category = g.risk_category AND h.month <= g.month) AS growth_of_100
FROM g
