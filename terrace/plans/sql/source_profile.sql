WITH q AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN strftime(try_cast(date AS DATE), '%Y-%m-%d') END AS p, ticker AS e FROM quotes
), s AS (
    SELECT CASE WHEN regexp_full_match(last_processing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN strftime(try_cast(last_processing_date AS DATE), '%Y-%m-%d') END AS p, ticker AS e FROM esg_scores
), n AS (
    SELECT lpad(CAST(year AS VARCHAR), 4, '0') AS p, country AS e FROM energy_capacity
)
SELECT 'stocks' AS dataset, count(*) AS row_count, count(DISTINCT e) AS entity_count, min(p) AS first_period, max(p) AS last_period FROM q
UNION ALL
SELECT 'esg', count(*), count(DISTINCT e), min(p), max(p) FROM s
UNION ALL
SELECT 'energy', count(*), count(DISTINCT e), min(p), max(p) FROM n
