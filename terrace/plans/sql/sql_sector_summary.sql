SELECT sector, year, quarter, count(*) AS company_count, avg(total_esg_risk_score) AS avg_total_esg_risk,
       count(*) FILTER (WHERE risk_category = 'High') AS high_risk_count
FROM @silver_esg@ AS s
GROUP BY sector, year, quarter
