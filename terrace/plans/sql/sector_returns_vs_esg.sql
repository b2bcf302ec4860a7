WITH q AS (
    SELECT c.sector, s.year, s.quarter, count(*) AS quote_rows,
           round(CAST(CAST(avg(s.daily_return) AS VARCHAR) AS DECIMAL(38,17)), 4)::DOUBLE AS avg_daily_return
    FROM @silver_quotes@ AS s JOIN companies AS c ON s.ticker = c.ticker
    WHERE s.date IS NOT NULL
    GROUP BY c.sector, s.year, s.quarter
), e AS (
    SELECT c.sector, s.year, s.quarter, count(*) AS assessments,
           round(CAST(avg(s.total_esg_risk_score) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_total_esg_risk
    FROM @silver_esg@ AS s JOIN companies AS c ON s.ticker = c.ticker
    WHERE s.last_processing_date IS NOT NULL
    GROUP BY c.sector, s.year, s.quarter
)
SELECT coalesce(q.sector, e.sector) AS sector, coalesce(q.year, e.year) AS year,
       coalesce(q.quarter, e.quarter) AS quarter,
       q.quote_rows, q.avg_daily_return, e.assessments, e.avg_total_esg_risk
FROM q FULL OUTER JOIN e
  ON q.sector IS NOT DISTINCT FROM e.sector AND q.year = e.year AND q.quarter = e.quarter
