WITH typed AS (
    SELECT ticker,
           CASE WHEN regexp_full_match(last_processing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(last_processing_date AS DATE) END AS baseline_date,
           CASE WHEN isnan(total_esg_risk_score) THEN NULL ELSE total_esg_risk_score END AS t,
           CASE WHEN isnan(environmental_risk) THEN NULL ELSE environmental_risk END AS e,
           CASE WHEN isnan(social_risk) THEN NULL ELSE social_risk END AS s,
           CASE WHEN isnan(governance_risk) THEN NULL ELSE governance_risk END AS g,
           controversy_score AS c
    FROM esg_scores
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY baseline_date DESC, t DESC NULLS LAST,
                                     e DESC NULLS LAST, s DESC NULLS LAST, g DESC NULLS LAST, c DESC NULLS LAST) AS rn
        FROM typed WHERE baseline_date IS NOT NULL) WHERE rn = 1
)
SELECT co.ticker, co.company_name, co.sector, co.improvement, l.baseline_date,
       coalesce(l.t, 25.0) AS base_total, coalesce(l.e, 8.0) AS base_environmental,
       coalesce(l.s, 8.0) AS base_social, coalesce(l.g, 8.0) AS base_governance,
       coalesce(l.c, 2) AS base_controversy
FROM companies AS co LEFT JOIN latest AS l ON co.ticker = l.ticker
