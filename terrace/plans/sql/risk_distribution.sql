WITH c AS (
    SELECT sector, risk_category, count(*) AS assessments
    FROM @silver_esg@ AS s
    GROUP BY sector, risk_category
)
SELECT sector, risk_category, assessments,
       round(CAST(assessments * 100.0 / sum(assessments) OVER (PARTITION BY sector) AS DECIMAL(38,10)), 2)::DOUBLE
           AS share_pct
FROM c
