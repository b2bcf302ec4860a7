SELECT ticker, last_processing_date, year, quarter, total_esg_risk_score, environmental_risk, social_risk,
       governance_risk, controversy_score, risk_category, esg_rating, has_controversy
FROM @silver_esg@ AS s
