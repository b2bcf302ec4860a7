WITH e AS (
    SELECT ticker, last_processing_date AS date, company_name, trim(sector, ' ') AS sector
    FROM @silver_esg@ AS s WHERE last_processing_date IS NOT NULL
), k AS (
    SELECT e.ticker, e.date, e.company_name, coalesce(e.sector,
           (SELECT arg_max(p.sector, p.date) FROM e AS p WHERE p.ticker = e.ticker AND p.date < e.date AND p.sector IS NOT NULL),
           (SELECT arg_min(p.sector, p.date) FROM e AS p WHERE p.ticker = e.ticker AND p.date > e.date AND p.sector IS NOT NULL)) AS sector
    FROM e
), c AS (
    SELECT * FROM k WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY row_number() OVER w = 1 OR lag(company_name) OVER w IS DISTINCT FROM company_name OR lag(lower(sector)) OVER w IS DISTINCT FROM lower(sector)
)
SELECT ticker, row_number() OVER w AS version, company_name, sector, date AS valid_from,
       CAST(lead(date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to, lead(date) OVER w IS NULL AS is_current
FROM c WINDOW w AS (PARTITION BY ticker ORDER BY date)
