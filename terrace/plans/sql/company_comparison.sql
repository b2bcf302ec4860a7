WITH latest AS (
    SELECT ticker, arg_max(company_name, last_processing_date) AS company_name,
           arg_max(sector, last_processing_date) AS sector,
           max(last_processing_date) AS latest_date,
           arg_max(total_esg_risk_score, last_processing_date) AS total_esg_risk_score
    FROM @silver_esg@ AS s
    WHERE last_processing_date IS NOT NULL
    GROUP BY ticker
), means AS (
    SELECT ticker, round(CAST(avg(total_esg_risk_score) OVER (PARTITION BY sector) AS DECIMAL(38,10)), 2)::DOUBLE
               AS sector_avg_latest
    FROM latest
)
SELECT l.ticker, l.company_name, l.sector, l.latest_date, l.total_esg_risk_score, m.sector_avg_latest,
       round(CAST(l.total_esg_risk_score AS DECIMAL(20,8)) - CAST(m.sector_avg_latest AS DECIMAL(20,8)), 2)::DOUBLE
           AS diff_from_sector
FROM latest AS l JOIN means AS m USING (ticker)
