SELECT company_name, ticker, sector,
       CASE WHEN isnan(total_esg_risk_score) THEN NULL ELSE total_esg_risk_score END AS total_esg_risk_score,
       CASE WHEN isnan(environmental_risk) THEN NULL ELSE environmental_risk END AS environmental_risk,
       CASE WHEN isnan(social_risk) THEN NULL ELSE social_risk END AS social_risk,
       CASE WHEN isnan(governance_risk) THEN NULL ELSE governance_risk END AS governance_risk,
       controversy_score, last_processing_date, 'yahoo_finance_esg_csv' AS source
FROM esg_scores
