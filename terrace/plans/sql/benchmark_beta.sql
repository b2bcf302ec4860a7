WITH s AS (
    SELECT date, ticker, close FROM @silver_quotes@ AS q WHERE date IS NOT NULL AND close > 0
), r AS (
    SELECT s.ticker, (s.close / lag(s.close) OVER w - 1) * 100 AS r, (b.close / lag(b.close) OVER w - 1) * 100 AS m
    FROM s JOIN s AS b ON b.date = s.date AND b.ticker = '^ZQXI' WINDOW w AS (PARTITION BY s.ticker ORDER BY s.date)
), c AS (
    SELECT ticker, count(m) AS n, covar_samp(r, m) AS c, var_samp(m) AS v, stddev_samp(r) * stddev_samp(m) AS d FROM r GROUP BY ticker
)
SELECT t.ticker, coalesce(n, 0) AS paired_returns, CASE WHEN v > 0 THEN c / v END AS beta, CASE WHEN d > 0 THEN c / d END AS correlation
FROM (SELECT DISTINCT ticker FROM s) AS t LEFT JOIN c ON c.ticker = t.ticker
