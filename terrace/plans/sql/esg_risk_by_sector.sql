SELECT sector, count(*) AS assessments,
       round(CAST(avg(total_esg_risk_score) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_total_esg_risk
FROM @silver_esg@ AS s
GROUP BY sector
