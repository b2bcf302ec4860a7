WITH g AS (
    SELECT sector, year, quarter,
           count(*) AS company_count,
           round(CAST(avg(environmental_risk) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_environmental_risk,
           round(CAST(avg(social_risk) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_social_risk,
           round(CAST(avg(governance_risk) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_governance_risk,
           round(CAST(avg(total_esg_risk_score) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_total_esg_risk,
           round(CAST(avg(controversy_score) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_controversy_score,
           count(*) FILTER (WHERE has_controversy) AS companies_with_controversy,
           count(*) FILTER (WHERE risk_category = 'High') AS high_risk_companies,
           count(*) FILTER (WHERE risk_category = 'Medium') AS medium_risk_companies,
           count(*) FILTER (WHERE risk_category = 'Low') AS low_risk_companies
    FROM @silver_esg@ AS s
    GROUP BY sector, year, quarter
)
SELECT *, round(CAST(companies_with_controversy * 100.0 / company_count AS DECIMAL(38,10)), 2)::DOUBLE AS controversy_rate_pct
FROM g
ORDER BY sector NULLS FIRST, year NULLS FIRST, quarter NULLS FIRST
