WITH g AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS i, count(*) OVER (PARTITION BY ticker) AS n FROM @quotes_moving_avg@ AS m
), t AS (
    SELECT b.ticker, b.i, b.close AS buy, coalesce(min(e.i), any_value(b.n)) AS j
    FROM g AS b LEFT JOIN g AS e ON e.ticker = b.ticker AND e.i > b.i AND e.ma_7d <= e.ma_30d
    WHERE b.golden_cross GROUP BY b.ticker, b.i, b.close
), r AS (
    SELECT t.ticker, CASE WHEN t.buy > 0 AND g.close > 0 THEN (g.close - t.buy) / t.buy * 100 END AS r
    FROM t JOIN g ON g.ticker = t.ticker AND g.i = t.j
), a AS (
    SELECT ticker, count(*) AS trades, count(*) FILTER (WHERE r > 0) AS wins, avg(r) AS mean, (product(1 + r / 100) - 1) * 100 AS total FROM r GROUP BY ticker
), h AS (
    SELECT ticker, arg_min(close, date) AS first, arg_max(close, date) AS last FROM g GROUP BY ticker
)
SELECT h.ticker, coalesce(trades, 0) AS trades, coalesce(wins, 0) AS winning_trades, mean AS avg_trade_return_pct,
       coalesce(total, 0) AS strategy_return_pct, CASE WHEN first > 0 AND last > 0 THEN (last - first) / first * 100 END AS hold_return_pct
FROM h LEFT JOIN a ON a.ticker = h.ticker
