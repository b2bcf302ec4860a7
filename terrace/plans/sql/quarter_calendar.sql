WITH q AS (
    SELECT CAST(last_day(s + INTERVAL 2 MONTH) AS DATE) AS quarter_end
    FROM generate_series(DATE '2014-01-01', DATE '2025-10-01', INTERVAL 3 MONTH) AS t(s)
)
SELECT c.ticker, q.quarter_end, CAST(year(q.quarter_end) AS INTEGER) AS year,
       CAST(quarter(q.quarter_end) AS INTEGER) AS quarter
FROM companies AS c, q
WHERE q.quarter_end BETWEEN DATE '2014-01-01' AND DATE '2025-12-31'
