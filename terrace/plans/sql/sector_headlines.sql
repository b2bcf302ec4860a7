WITH per_company AS (
    SELECT sector, ticker, bool_or(has_controversy) AS any_controversy
    FROM @silver_esg@ AS s
    GROUP BY sector, ticker
), c AS (
    SELECT sector, count(*) AS companies, count(*) FILTER (WHERE any_controversy) AS with_controversy
    FROM per_company GROUP BY sector
), m AS (
    SELECT sector,
           round(CAST(avg(total_esg_risk_score) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_total_esg_risk,
           round(CAST(avg(environmental_risk) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_environmental_risk,
           round(CAST(avg(social_risk) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_social_risk,
           round(CAST(avg(governance_risk) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_governance_risk
    FROM @silver_esg@ AS s
    GROUP BY sector
)
SELECT c.sector, c.companies, m.avg_total_esg_risk,
       CASE WHEN m.avg_total_esg_risk IS NULL THEN NULL WHEN m.avg_total_esg_risk < 20 THEN 'Low'
            WHEN m.avg_total_esg_risk < 30 THEN 'Medium' ELSE 'High' END AS risk_category,
       round(CAST(c.with_controversy * 100.0 / c.companies AS DECIMAL(38,10)), 2)::DOUBLE AS controversy_share_pct,
       m.avg_environmental_risk, m.avg_social_risk, m.avg_governance_risk
FROM c JOIN m ON c.sector IS NOT DISTINCT FROM m.sector
