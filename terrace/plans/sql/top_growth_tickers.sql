WITH ends AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date,
           arg_min(close, date) AS first_close, arg_max(close, date) AS last_close
    FROM @silver_quotes@ AS s
    WHERE date IS NOT NULL
    GROUP BY ticker
), growth AS (
    SELECT *, (last_close - first_close) / first_close * 100 AS growth_pct
    FROM ends WHERE first_close <> 0
)
SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, ticker) AS INTEGER) AS rank,
       ticker, first_date, last_date, first_close, last_close, growth_pct
FROM growth
ORDER BY growth_pct DESC NULLS LAST, ticker
LIMIT 1
