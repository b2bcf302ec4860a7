WITH typed AS (
    SELECT company_name, ticker, sector,
           CASE WHEN isnan(total_esg_risk_score) THEN NULL ELSE total_esg_risk_score END AS total_esg_risk_score,
           CASE WHEN isnan(environmental_risk) THEN NULL ELSE environmental_risk END AS environmental_risk,
           CASE WHEN isnan(social_risk) THEN NULL ELSE social_risk END AS social_risk,
           CASE WHEN isnan(governance_risk) THEN NULL ELSE governance_risk END AS governance_risk,
           controversy_score,
           CASE WHEN regexp_full_match(last_processing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(last_processing_date AS DATE) END AS last_processing_date
    FROM esg_scores
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ticker, last_processing_date
        ORDER BY total_esg_risk_score DESC NULLS LAST, environmental_risk DESC NULLS LAST,
                 social_risk DESC NULLS LAST, governance_risk DESC NULLS LAST,
                 controversy_score DESC NULLS LAST, company_name DESC NULLS LAST, sector DESC NULLS LAST) AS rn
    FROM typed
    WHERE total_esg_risk_score IS NOT NULL
)
SELECT company_name, ticker, sector, last_processing_date,
       environmental_risk, social_risk, governance_risk, total_esg_risk_score, controversy_score,
       CASE WHEN total_esg_risk_score < 20 THEN 'Low' WHEN total_esg_risk_score < 30 THEN 'Medium'
            ELSE 'High' END AS risk_category,
       CASE WHEN total_esg_risk_score < 20 THEN 'AAA' WHEN total_esg_risk_score < 25 THEN 'AA'
            WHEN total_esg_risk_score < 30 THEN 'A' WHEN total_esg_risk_score < 35 THEN 'BBB'
            WHEN total_esg_risk_score < 40 THEN 'BB' WHEN total_esg_risk_score < 45 THEN 'B'
            ELSE 'CCC' END AS esg_rating,
       coalesce(controversy_score > 0, false) AS has_controversy,
       CAST(year(last_processing_date) AS INTEGER) AS year,
       CAST(quarter(last_processing_date) AS INTEGER) AS quarter
FROM ranked
WHERE rn = 1
